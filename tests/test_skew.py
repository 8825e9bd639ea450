"""Hot keys: results stay exact and no plan funnels a hot group through one
partition. The records are made up for the test."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from folio.operators import reports as R
from folio.operators.relational import top_k_per_group

SCHEMA = (
    "authors array<struct<key:string>>, genres array<string>, number_of_pages bigint, publish_date string, "
    "publishers array<string>, title string, created string, publish_year int"
)


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        keys = ["HOT"] if hot else [f"A{i % 97}", f"A{(i * 7) % 89}"]
        year = 1990 if i % 4 else 1950 + i % 40
        rows.append(([{"key": k} for k in keys], ["Fiction"], 100 + i, str(year), [f"P{i % 5}"], f"T{i}", "2008-01-01", year))
    return spark.createDataFrame(rows, SCHEMA).repartition(8).cache()


def test_top_authors_per_year_exact_under_skew(skewed):
    counts = defaultdict(Counter)
    for r in skewed.collect():
        for k in {a["key"] for a in r.authors}:
            counts[r.publish_year][k] += 1
    want = set()
    for y, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        want |= {(y, i + 1, a, n) for i, (a, n) in enumerate(ranked)}
    got = {tuple(r) for r in R.top_authors_per_year(skewed).collect()}
    assert got == want


def test_per_group_ranking_is_two_stage(skewed):
    counts = R.author_rows(skewed, "publish_year").groupBy("publish_year", "author").count()
    ranked = top_k_per_group(counts, ["publish_year"], [F.desc("count"), F.asc("author")], 3, item_col="author")
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert plan.count("Window") >= 2


def test_author_counts_under_skew(skewed):
    want = Counter(k for r in skewed.collect() for k in {a["key"] for a in r.authors})
    got = {r.author: r.book_count for r in R.author_counts(skewed).collect()}
    assert got == dict(want)
    assert got["HOT"] == 1000
