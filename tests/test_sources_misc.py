"""Delimited side tables, keyed lookups and ANSI-independent cleaning."""

import pytest

from folio.operators.cleaning import clean_catalog
from folio.operators.relational import lookup_by_key
from folio.sources.delimited import load_shelf_map, scan_csv
from folio.sources.tables import read_table
from tests.edge_catalog import edge_editions


def test_csv_with_spaced_headers_and_lookup(spark, sf_small, tmp_path):
    nation = read_table(spark, sf_small, "nation").select("n_nationkey", "n_name", "n_regionkey")
    path = str(tmp_path / "nation_csv")
    nation.toDF("Nation key", "Nation name", "Region key").coalesce(1).write.option("header", True).csv(path)
    side = scan_csv(spark, path)
    assert side.columns == ["Nation key", "Nation name", "Region key"]
    assert all(t == "string" for _, t in side.dtypes)
    first = nation.orderBy("n_nationkey").first()
    got = lookup_by_key(side, "NATION NAME", first["n_name"], ["nation KEY", "Region key"]).collect()
    assert [tuple(r) for r in got] == [(str(first["n_nationkey"]), str(first["n_regionkey"]))]
    with pytest.raises(KeyError):
        lookup_by_key(side, "no such column", "x", ["Nation key"])


def test_shelf_map_parsing(spark, sf_small):
    shelf = load_shelf_map(read_table(spark, sf_small, "shelf_lines"))
    rows = {(r.genre_label, r.shelf_name) for r in shelf.collect()}
    assert ("Poetry, collected", "Verse and stage") in rows
    assert ("History", "Verse and stage") in rows and ("History", "Nonfiction") in rows
    assert all(r.genre_label != "Genre label" for r in shelf.collect())
    assert shelf.where("genre_label = ''").count() == 0
    assert ("Reference ", "Reference desk ") in rows and ("Reference", "Verse and stage") in rows


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cleaning_same_with_ansi_on_and_off(spark, tmp_path, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = sorted(r.title for r in clean_catalog(edge_editions(spark, tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == [" ", "Atlas", "Atlas", "Birch", "Cedar", "Elm", "Fir"]
