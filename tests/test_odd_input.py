"""Rare input that jobs must not lose, misread or destroy. All rows are made up for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from folio.functions.dates import created_date, created_timestamp
from folio.operators import graph, quality, reports
from folio.operators.shelves import books_per_shelf
from folio.sources import snapshots
from folio.sources.delimited import load_shelf_map
from folio.sources.json_lines import EDITION_RECORD_SCHEMA, discover_schema, parse_dump_lines
from folio.streaming import dump_ingest, edits


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run ", dir="/tmp")  # with a space


def test_change_two_months_late_still_counts(spark, folder):
    new, old = dt.datetime(2021, 9, 1, 10, 5), dt.datetime(2021, 7, 1, 3, 0)
    for i, rows in enumerate([[(1, new), (2, new)], [(3, old), (1, new)]]):
        frame = spark.createDataFrame([(c, "k", "upsert", 1, t, t) for c, t in rows], "change_id long, key string, op string, revision long, changed_at timestamp, received_at timestamp")
        frame.coalesce(1).write.parquet(f"{folder}/staged/{i}")
    edits.start_hourly_change_counts(spark, f"{folder}/staged/*", f"{folder}/out", f"{folder}/cp", files_per_trigger=1).awaitTermination()
    got = {r.window_start: r.change_count for r in edits.read_hourly_change_counts(spark, f"{folder}/out").collect()}
    assert got == {dt.datetime(2021, 9, 1, 10): 2, dt.datetime(2021, 7, 1, 3): 1}


def test_dump_file_in_two_parts_is_ingested_whole(spark, folder):
    paths = dump_ingest.DumpIngestPaths(*(f"{folder}/{x}" for x in ("raw", "bad", "ledger", "cp")))
    for part in ([1, 2], [2, 3]):
        lines = spark.createDataFrame([("a.json", n, f'{{"key":"k{n}"}}') for n in part], dump_ingest.DUMP_LINES_SCHEMA)
        lines.coalesce(1).write.mode("append").parquet(f"{folder}/staged")
        dump_ingest.start_dump_ingest(spark, f"{folder}/staged", paths).awaitTermination()
    assert sorted(r.line_no for r in dump_ingest.read_raw_table(spark, paths).collect()) == [1, 2, 3]


def test_a_good_line_is_exactly_one_object(spark):
    bad = ['{"key":"a"} {"key":"b"}', '{"key":"a"} junk}', '{"key":"a"},{"key":"b"}', '[{"key":"a"}]', '{"key":"a","key":"b"}', '{"key":']
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate([*bad, '{"key":"a"}', ' {"key":"b","more":{"x":[1,"s"]}} ', " "])], "file_name string, line_no long, line string")
    good, rest = parse_dump_lines(lines)
    assert sorted(r.key for r in good.collect()) == ["a", "b"]
    assert sorted(r.line_no for r in rest.collect()) == list(range(len(bad)))
    found = {r.field_path: (r.kinds, r.lines) for r in discover_schema(lines).collect()}
    assert found == {"key": ("string", 2), "more": ("object", 1), "more.x": ("array", 1), "more.x[]": ("integer,string", 1)}


def test_an_input_is_never_overwritten(spark, folder):
    spark.range(3).write.parquet(f"{folder}/in put")
    table = spark.read.parquet(f"{folder}/in put")
    with pytest.raises(ValueError):
        snapshots.write_snapshot(table, f"{folder}/in put")
    assert table.count() == 3


def test_stored_rows_that_differ_only_in_nulls_do_not_match(spark, folder):
    kind = "a array<string>, b string, c string"
    spark.createDataFrame([(None, "x", None)], kind).write.parquet(f"{folder}/t")
    check = lambda row: snapshots.verify_snapshot(spark, spark.createDataFrame([row], kind), f"{folder}/t").first().matches
    assert check((None, "x", None)) and not check(([], "x", None)) and not check((None, None, "x"))


def test_shelves(spark):
    lines = ["Label,Name,Code", "A ,Desk , D", 'B,"Big, wide",W', "C,,X", "B,Desk ,D", "", "E,Empty"]
    shelves = load_shelf_map(spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string"))
    assert [tuple(r) for r in shelves.where("genre_label IN ('A ', 'C')").orderBy("genre_label").collect()] == [("A ", "Desk ", " D"), ("C", None, "X")]
    books = spark.createDataFrame([(["A ", "B"],), (["B", "B", None],), (["C"],), ([],), (["A"],)], "genres array<string>")
    got = {r.shelf: r.book_count for r in books_per_shelf(books, shelves).collect()}
    assert got == {"Desk ": 2, "Big, wide": 2, "Empty": 0, None: 3}


def test_pagerank_that_does_not_settle_is_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0)], "u string, v string, w double")
    with pytest.raises(RuntimeError):
        graph.weighted_pagerank(edges, rel_tol=0.0, max_iter=10)


def test_creation_times_without_minutes_or_with_a_line_break(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2008-04-01T10",), ("2008-04-01 noon\nlocal",)], "c string")
        got = rows.select(F.unix_seconds(created_timestamp("c")), created_date("c")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0][0] == int(dt.datetime(2008, 4, 1, 10, tzinfo=dt.timezone.utc).timestamp())
    assert got[0][1] == got[1][1] == dt.date(2008, 4, 1)


def test_report_on_an_empty_table(spark):
    empty = spark.createDataFrame([], EDITION_RECORD_SCHEMA)
    assert {r.metric: r.value for r in quality.quality_report(empty).collect()}["raw_rows"] == 0


def test_records_of_a_very_common_title(spark):
    books = spark.range(5000).selectExpr("array() AS authors", "if(id % 3 = 0, 'Poems', concat('T', id)) AS title")
    assert reports.repeated_titles(books).count() == 1667
