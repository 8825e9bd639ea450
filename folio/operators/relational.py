"""Generic relational building blocks: scalar-subquery filters, semi joins,
top-k (global and per group), previews and keyed lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` equals the column's global maximum.

    The maximum is an uncorrelated scalar subquery (a separate partial/final
    aggregate), so no window funnels every row through one task.
    """
    top = df.agg(F.max(column)).scalar()
    return df.where(F.col(column) == top)


def splittable_key(df: DataFrame, key: str) -> DataFrame:
    """Make a join on the text or array column ``key`` of an aggregated table shuffle both of its sides.

    Spark splits the rows of a hot key over several tasks only where both sides of a
    join come straight from a shuffle. A table that was grouped by the key is already
    in place and would prevent that; with the key computed anew, it is sent again.
    """
    nothing = F.lit("") if df.schema[key].dataType.typeName() == "string" else F.slice(key, 1, 0)
    return df.withColumn(key, F.concat(F.col(key), nothing))


def semi_join(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys``, never multiplied.

    No broadcast hint: the key side grows with the data, so the planner and AQE
    decide from measured sizes (and split skewed keys) at run time.
    """
    return df.join(keys, on=on, how="left_semi")


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a TakeOrderedAndProject,
    which keeps a k-row heap per partition instead of sorting everything."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    item_col: str,
    rank_col: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Two stages keep a hot group from landing in one task: rows are first ranked
    within (group, hash(item) mod buckets), keeping k per bucket, and only those
    at most ``buckets * k`` survivors per group meet in the final ranking.
    ``order`` must be a total order so ranks never tie.
    """
    salt = F.pmod(F.xxhash64(F.col(item_col)), F.lit(buckets))
    salted = df.withColumn("_bucket", salt)
    w1 = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
    return ranked.drop("_bucket", "_r")


def preview(df: DataFrame, n: int = 20, order: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given (a top-k, not a full sort)."""
    return (df.orderBy(*order) if order else df).limit(n)


def lookup_by_key(df: DataFrame, key: str, value, columns: list[str]) -> DataFrame:
    """Equality lookup with a projection; column names match case-insensitively.

    Stays a distributed filter: nothing is collected.
    """
    by_lower = {c.lower(): c for c in df.columns}

    def resolve(name: str) -> str:
        try:
            return by_lower[name.lower()]
        except KeyError:
            raise KeyError(f"no column {name!r} in {df.columns}") from None

    return df.where(F.col(f"`{resolve(key)}`") == F.lit(value)).select(
        *[F.col(f"`{resolve(c)}`") for c in columns]
    )
