"""The command-line runner stores what the library functions return."""

from folio.__main__ import main
from folio.plans import queries
from folio.sources.snapshots import scan_snapshot


def test_query_command_stores_result(spark, sf_small, tmp_path):
    out = str(tmp_path / "top")
    main(["query", "top_genres", "--data-dir", sf_small, "--out", out])
    stored = sorted(map(tuple, scan_snapshot(spark, out).collect()))
    assert stored == sorted(map(tuple, queries.top_genres(spark, sf_small).collect()))


def test_curate_then_publish(spark, sf_small, tmp_path):
    cur, rep = str(tmp_path / "cur"), str(tmp_path / "rep")
    main(["curate", "--data-dir", sf_small, "--out", cur])
    main(["publish", "--curated", cur, "--out", rep])
    assert scan_snapshot(spark, f"{rep}/top_authors").count() == 5


def test_stream_command_catches_up(spark, sf_small, tmp_path):
    from pyspark.sql import functions as F

    from folio.streaming import edits

    staged, out = str(tmp_path / "staged"), str(tmp_path / "out")
    feed = spark.read.parquet(f"{sf_small}/edition_changes.parquet")
    feed.write.parquet(staged)
    main(["stream-hourly", "--staged", staged, "--out", out])
    counts = edits.read_hourly_change_counts(spark, f"{out}/table")
    assert counts.agg(F.sum("change_count")).first()[0] == feed.select("change_id").distinct().count()


def test_curate_from_json_dump(spark, tmp_path):
    import json

    from tests.edge_catalog import RECORDS

    dump = tmp_path / "dump.jsonl"
    # One malformed line on top of the made-up records: it must not survive cleaning.
    dump.write_text("\n".join(json.dumps(r) for r in RECORDS) + "\n{\"key\": \"broken\"\n")
    out = str(tmp_path / "cur")
    main(["curate", "--json", str(dump), "--out", out])
    titles = sorted(r.title for r in scan_snapshot(spark, out).collect())
    assert titles == [" ", "Atlas", "Atlas", "Birch", "Cedar", "Elm", "Fir"]
