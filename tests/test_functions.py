"""Edge cases of the column expressions."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from folio.functions import arrays, dates


def one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_publish_year_last_four(spark):
    values = ["1987", "c1987", "[1987]", "1999.", "1987-03-05", "9999", "87", " 995", "x+123", None, "١٩٨٧", "", "987\u00a0", "\u2003987"]
    assert one(spark, values, dates.publish_year) == [1987, 1987, None, None, None, 9999, 87, 995, 123, None, None, None, 987, 987]


def test_created_date_forms(spark):
    values = ["2008", "2008-4", "2008-04-01Tjunk", " 2008-04-01 ", "2008-02-30", "unknown", "", "2008-04-01 03:00:00", "+2008-01-01"]
    got = one(spark, values, dates.created_date)
    assert got == [dt.date(2008, 1, 1), dt.date(2008, 4, 1), dt.date(2008, 4, 1), dt.date(2008, 4, 1), None, None, None, dt.date(2008, 4, 1), None]


def test_created_timestamp_is_utc_without_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        values = [
            "2008-04-01T03:28:50", "2021-12-31T23:30:00-05:00", "2008-04-01Tjunk", "2008-04-01", "2008-04-01 03:00",
            "2008", "2008-4-1 3:00:00", " 2008-04-01T03:28:50Z ", "2008-02-30T00:00:00", "2008-04-01T24:00:00",
        ]
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = [r[0] for r in df.select(F.unix_seconds(dates.created_timestamp(F.col("v")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [
        1207020530, 1641011400, None, 1207008000, 1207018800, 1199145600, 1207018800, 1207020530, None, None,
    ]


def test_publish_month(spark):
    values = ["23 Sept 1970", "March 5, 1951", "1965", "Mayhem 1999", "xjan 2001 feb", "12 Mar 1965", None]
    assert one(spark, values, dates.publish_month) == [9, 3, None, 5, 2, 3, None]


def test_birth_year(spark):
    values = ["c. 1850", "March 3, 1921", "12345", "fl. 1700-1750", None, "99"]
    assert one(spark, values, dates.birth_year) == [1850, 1921, None, 1700, None, None]


def test_pair_rows_brute_force(spark):
    lists = [["b", "a", "c"], ["x"], [], None, ["q", "p"], ["d", "c", "b", "a"], [f"w{i:03}" for i in range(300)]]
    df = spark.createDataFrame([(l,) for l in lists], "v array<string>")
    got = sorted((p.a, p.b) for p in arrays.pair_rows(df, "v").collect())
    assert got == sorted(pair for l in lists for pair in itertools.combinations(sorted(l or []), 2))


def test_author_keys_distinct_present(spark):
    df = spark.createDataFrame([([{"key": "A"}, {"key": None}, None, {"key": "A"}, {"key": "B"}],), (None,)],
                               "authors array<struct<key:string>>")
    got = [r[0] for r in df.select(arrays.author_keys("authors")).collect()]
    assert got == [["A", "B"], None]
