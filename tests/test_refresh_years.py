"""Folding dump lines into a catalog stored by year leaves what a full rebuild gives."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from folio.plans import jobs, queries
from folio.plans.catalog import curated_catalog
from folio.sources.tables import DUMP_LINES, read_table
from tests.helpers import spark_rows


@pytest.fixture
def catalog(spark, odd_dir, tmp_path):
    jobs.store_by_year(curated_catalog(spark, odd_dir), f"{tmp_path}/catalog")
    return tmp_path


def files(path):
    years = {}
    for f in Path(f"{path}/catalog").glob("publish_year=*/*.parquet"):
        years.setdefault(int(f.parent.name.split("=")[1]), set()).add((f.name, f.stat().st_mtime_ns))
    return years


def fold(spark, path, lines):
    return {r.publish_year: tuple(r)[1:] for r in jobs.refresh_changed_years(spark, f"{path}/catalog", lines, f"{path}/staged", f"{path}/bad").collect()}


def stored(spark, path, like):
    return spark_rows(spark.read.parquet(f"{path}/catalog").select(*like.columns))


def test_only_years_with_new_records_are_rewritten(spark, odd_dir, catalog):
    lines, before = read_table(spark, odd_dir, DUMP_LINES), files(catalog)
    rebuilt = queries.refresh_catalog_from_dump(spark, odd_dir)
    had = {r.publish_year: r["count"] for r in curated_catalog(spark, odd_dir).groupBy("publish_year").count().collect()}
    has = {r.publish_year: r["count"] for r in rebuilt.groupBy("publish_year").count().collect()}
    got = fold(spark, catalog, lines)
    assert got == {y: (n, n - had.get(y, 0), n > had.get(y, 0)) for y, n in has.items()}
    assert stored(spark, catalog, rebuilt) == spark_rows(rebuilt)
    after = files(catalog)
    assert {y for y in after if after[y] != before.get(y)} == {y for y, (_, _, rewritten) in got.items() if rewritten}
    assert spark.read.parquet(f"{catalog}/bad").columns == ["file_name", "line_no", "line"]
    again = fold(spark, catalog, lines.orderBy(F.desc("line_no")))
    assert files(catalog) == after and not any(added or rewritten for _, added, rewritten in again.values())


def test_a_stop_while_years_are_replaced_loses_nothing(spark, odd_dir, catalog, monkeypatch):
    lines, store = read_table(spark, odd_dir, DUMP_LINES), jobs.store_by_year

    def stop(books, path):
        store(books.limit(5), path)  # as if files had been removed already
        raise OSError("stopped")

    monkeypatch.setattr(jobs, "store_by_year", stop)
    with pytest.raises(OSError):
        fold(spark, catalog, lines)
    monkeypatch.undo()
    fold(spark, catalog, lines)
    rebuilt = queries.refresh_catalog_from_dump(spark, odd_dir)
    assert stored(spark, catalog, rebuilt) == spark_rows(rebuilt)


def test_new_years_and_lines_without_records(spark, catalog):
    record = {"key": "/books/E1M", "title": "New", "authors": [], "genres": [], "number_of_pages": 99, "publish_date": "2055", "created": {"type": "t", "value": "2010-01-01"}}
    lines = spark.createDataFrame([("f", 1, json.dumps(record)), ("f", 2, "{"), ("f", 3, "")], "file_name string, line_no long, line string")
    assert fold(spark, catalog, lines)[2055] == (1, 1, True)
    assert not any(r[2] for r in fold(spark, catalog, lines.where("line_no > 1")).values())
