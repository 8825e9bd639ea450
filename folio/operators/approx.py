"""Approximate and sampled views of the curated catalog, for very large data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.cleaning import ANALYSIS_FIELDS
from folio.operators.reports import author_rows, explode_genres

QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_authors_per_year(books: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Theta-sketch estimate of distinct authors per publication year.

    A theta sketch is exact until it holds 2**lg_nom_entries values and has a
    relative standard error of about 1/sqrt(2**lg_nom_entries) beyond (0.8% at
    the default), so small years are exact and large ones stay within a few
    percent. Sketches merge map-side, so memory per task is bounded whatever a
    year's size.
    """
    return (
        author_rows(books, "publish_year")
        .groupBy("publish_year")
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("author", lg_nom_entries)).cast("double").alias("approx_author_count"))
    )


def approx_page_quantiles(books: DataFrame, quantiles: list[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Page-count quantiles from a mergeable quantile sketch (rank error 1/accuracy)."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = books.agg(F.percentile_approx("number_of_pages", qs, accuracy).alias("p"))
    return est.select(
        F.posexplode(F.arrays_zip(qs.alias("quantile"), F.col("p").alias("pages"))).alias("i", "z")
    ).select(F.col("z.quantile").cast("double").alias("quantile"), F.col("z.pages").cast("bigint").alias("pages"))


def approx_top_genres(books: DataFrame, support: float = 0.045) -> DataFrame:
    """Heavy-hitter genres of the bridge: those holding at least ``support`` of
    all bridge rows, with their counts.

    One aggregation pass with map-side combining gives per-genre counts; the
    bridge total is the sum of those counts, taken as a scalar subquery over
    the same aggregate (its exchange is reused, so the bridge is read once).
    Counts are exact, which is within any requested tolerance; memory per task
    is bounded by the distinct genres a task sees.
    """
    counts = explode_genres(books).groupBy("genre").agg(F.count(F.lit(1)).cast("double").alias("approx_count"))
    total = counts.agg(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= total * F.lit(support))


def sample_catalog(books: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each record independently with probability ``fraction``.

    The keep-draw is a seeded hash of the record's own fields, so the sample is
    the same for a seed however the data is partitioned or re-read after a lost
    executor (Bernoulli sampling by partition position would not be).
    """
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in ANALYSIS_FIELDS]), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return books.where(u < F.lit(fraction)).select(*ANALYSIS_FIELDS)
