"""Groups of editions that are one book under several keys, over records made up for the tests."""

import re

from folio.operators.editions import near_duplicate_groups

SCHEMA = """key string, title string, authors array<struct<key: string>>, genres array<string>, number_of_pages long,
    publish_date string, publishers array<string>, created struct<type: string, value: string>"""

# No two of these records are the same book, however alike they look.
BOOKS = [
    (None, None, None, None, None, None, None),
    ("", None, None, None, None, None, None),
    ("A", None, None, None, None, None, None),
    ("A", [], None, None, None, None, None),
    ("A", [None], None, None, None, None, None),
    ("A", [(None,)], None, None, None, None, None),
    ("A", [("",)], None, None, None, None, None),
    ("A", None, [], None, None, None, None),
    ("A", None, [None], None, None, None, None),
    ("A", None, [None, "x"], None, None, None, None),
    ("A", None, ["x", None], None, None, None, None),
    ("A", None, ["x"], None, None, None, None),
    ("A", None, None, None, None, ["x"], None),
    ("A", None, ['x","y'], None, None, None, None),
    ("A", None, ["x", "y"], None, None, None, None),
    ("A", None, None, 1, None, None, None),
    ("A", None, None, None, "1", None, None),
    ("A", None, None, None, None, None, (None, "1")),
]


def test_only_equal_records_are_grouped(spark):
    rows = [(f"k{i:02}{copy}", *b) for i, b in enumerate(BOOKS) for copy in "aab"]
    rows += [(None, "no key", *[None] * 6), ("z", "no key", *[None] * 6), ("c", "one key", *[None] * 6), ("c", "one key", *[None] * 6)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(f"k{i:02}a", 2, 3, b[0]) for i, b in enumerate(BOOKS)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bytes_that_are_no_text_differ(spark):
    plain = spark.createDataFrame([("a", "A", *[None] * 6), ("b", "A", *[None] * 6), ("c", "A", *[None] * 6)], SCHEMA)
    damaged = plain.selectExpr("key", "title", "authors", "genres", "number_of_pages", "cast(if(key = 'c', X'FE', X'FF') AS string) AS publish_date", "publishers", "created")
    assert [tuple(r) for r in near_duplicate_groups(damaged).collect()] == [("a", 2, 2, "A")]


def test_shuffles_carry_no_lists(spark):
    plan = near_duplicate_groups(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    moved = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert moved and not re.search("authors|genres|publishers", " ".join(moved))
