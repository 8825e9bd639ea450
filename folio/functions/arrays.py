"""Array helpers: author keys, present-value sets and unordered pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distinct_present(values) -> Column:
    """Distinct non-NULL elements of an array (NULL array stays NULL)."""
    return F.array_distinct(F.filter(_col(values), lambda v: v.isNotNull()))


def author_keys(authors="authors", field: str = "key") -> Column:
    """Distinct non-NULL ``authors[].key`` values of a record.

    A person listed twice on one record counts once; NULL elements and NULL keys
    are ignored.
    """
    return distinct_present(F.transform(_col(authors), lambda a: a[field]))


def pair_rows(rows: DataFrame, values, left: str = "a", right: str = "b") -> DataFrame:
    """One row for every unordered pair of two elements of each row's array, with left < right.

    The input should already be a distinct array; it is sorted (binary string order, which is
    code-point order) and each element meets those after it. Pairs come out one at a time, so a
    record with a very long list never has to hold all of its pairs in one row.
    """
    lists = rows.select(F.array_sort(_col(values)).alias("all"))
    firsts = lists.select("all", F.posexplode("all").alias("at", left))
    return firsts.select(left, F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias(right))
