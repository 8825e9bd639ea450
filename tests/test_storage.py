"""Stored snapshots: overwrite, read back, verification and compaction."""

import pytest
from pyspark.sql import functions as F

from folio.plans import jobs
from folio.plans.catalog import curated_catalog
from folio.sources import snapshots as SN
from folio.sources.tables import read_table


def test_curate_rerun_gives_same_table(spark, sf_small, tmp_path):
    editions = read_table(spark, sf_small, "editions")
    path = str(tmp_path / "curated")
    first = jobs.curate(spark, editions, path)
    n1 = first.count()
    fp1 = SN.fingerprint(first).first()
    second = jobs.curate(spark, editions, path)
    assert second.count() == n1 == curated_catalog(spark, sf_small).count()
    assert SN.fingerprint(second).first() == fp1
    assert [f.dataType.simpleString() for f in second.schema.fields][:1] == ["array<struct<key:string>>"]


def test_refuses_to_overwrite_own_input(spark, sf_small, tmp_path):
    path = str(tmp_path / "t")
    spark.range(10).write.parquet(path)
    df = spark.read.parquet(path).withColumn("x", F.col("id") * 2)
    with pytest.raises(ValueError):
        SN.write_snapshot(df, path)


def test_verify_detects_changed_content(spark, tmp_path):
    path = str(tmp_path / "v")
    df = spark.range(100).withColumn("s", F.col("id").cast("string"))
    SN.write_snapshot(df, path)
    assert SN.verify_snapshot(spark, df, path).first()["matches"]
    assert SN.verify_snapshot(spark, df, path, exact=True).first()["matches"]
    other = spark.range(100).withColumn("s", (F.col("id") + F.lit(1)).cast("string"))
    SN.write_snapshot(other, path)
    got = SN.verify_snapshot(spark, df, path).first()
    assert got["expected_rows"] == got["stored_rows"] == 100
    assert not got["matches"]
    assert not SN.verify_snapshot(spark, df, path, exact=True).first()["matches"]


def test_compacted_write_file_count(spark, sf_small, tmp_path):
    books = curated_catalog(spark, sf_small)
    path = str(tmp_path / "c")
    SN.write_snapshot(books, path, num_files=4)
    SN.write_snapshot(books, path, num_files=3)
    assert SN.data_file_count(spark, path) == 3
    assert SN.scan_snapshot(spark, path).count() == books.count()


def test_publish_written_reports_equal_results(spark, sf_small, tmp_path):
    books = jobs.curate(spark, read_table(spark, sf_small, "editions"), str(tmp_path / "cur"))
    out = str(tmp_path / "reports")
    counts = dict((r.report, r.row_count) for r in jobs.publish(spark, books, out).collect())
    assert set(counts) == set(jobs.REPORTS)
    for name, report in jobs.REPORTS.items():
        stored = SN.scan_snapshot(spark, f"{out}/{name}")
        assert stored.count() == counts[name]
        assert stored.exceptAll(report(books)).count() == 0
        assert report(books).exceptAll(stored).count() == 0


def test_catalog_views(spark, sf_small):
    books = curated_catalog(spark, sf_small)
    got = dict((r.view_name, r.row_count) for r in jobs.catalog_view_counts(spark, books).collect())
    assert got["books"] == books.count()
    assert got["book_genres"] == books.select(F.sum(F.size("genres"))).first()[0]


def test_ingest_rerun_adds_no_rows(spark, sf_small, tmp_path):
    lines = read_table(spark, sf_small, "dump_lines")
    paths = jobs.IngestPaths(raw=str(tmp_path / "raw"), quarantine=str(tmp_path / "quar"))
    first = jobs.ingest_dump(spark, lines, paths).count()
    again = jobs.ingest_dump(spark, lines, paths).count()
    quarantined = SN.scan_snapshot(spark, paths.quarantine)
    blank = lines.where(F.trim("line") == "").count()
    assert first == again
    assert first + quarantined.count() + blank == lines.count()
    assert quarantined.columns == ["file_name", "line_no", "line"]


def test_change_quarantine_holds_failures(spark, sf_small, tmp_path):
    feed = read_table(spark, sf_small, "edition_changes")
    path = str(tmp_path / "bad")
    checked = jobs.validate_changes(spark, feed, path)
    failed = {r.change_id for r in checked.where(~F.col("valid")).collect()}
    stored = SN.scan_snapshot(spark, path)
    assert {r.change_id for r in stored.select("change_id").collect()} == failed
    assert stored.where(F.col("reason").isNull()).count() == 0


def test_merge_twice_gives_same_table(spark, sf_small, tmp_path):
    editions = read_table(spark, sf_small, "editions")
    feed = read_table(spark, sf_small, "edition_changes")
    path = str(tmp_path / "merged")
    a = SN.fingerprint(jobs.merge_changes(spark, editions, feed, path)).first()
    b = SN.fingerprint(jobs.merge_changes(spark, editions, feed.unionByName(feed), path)).first()
    assert a == b
    merged = SN.scan_snapshot(spark, path)
    assert merged.count() == merged.select("key").distinct().count()


def test_few_rows_still_fill_every_file(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for n in range(5):
            path = str(tmp_path / f"few {n}")
            SN.write_snapshot(spark.range(5).repartition(5), path, num_files=4)
            assert SN.data_file_count(spark, path) == 4 and SN.scan_snapshot(spark, path).count() == 5
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
