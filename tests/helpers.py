"""Comparing Spark results with DuckDB results as multisets of plain values."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["editions", "authors", "edition_changes", "dump_lines", "shelf_lines"]


def plain(v):
    if hasattr(v, "asDict"):
        return tuple(plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def key(row):
    return repr(row)


def spark_rows(df):
    return sorted((plain(tuple(r)) for r in df.collect()), key=key)


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return sorted((plain(tuple(r)) for r in rows), key=key)
