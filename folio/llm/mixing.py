"""Mixing the sources of a corpus to target weights.

Sources are weighted by their share of all tokens raised to an exponent between 0 (all
equal) and 1 (as they are). The exponent is found by bisection: the flattest mixture that
stays within a repetition limit, or the one with a given entropy. A token budget then
turns weights into passes over each source. Every pass is a block with its own random
order; the last block is cut where the budget of its source is used up.

The result has one row for every use of a document. Sorted by ``position`` it is a
training order in which every stretch holds the sources in their target proportions.

Tokens are words between ASCII white space; a null text has none. A null source is a
source of its own. A source without any token gets no share. Orders come from a hash of a
document's id and text, so runs repeat exactly, and repeated rows stay repeated.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folio.session import ensure_checkpoint_dir

BUCKETS = 4096


def weights(tokens: np.ndarray, exponent: float) -> np.ndarray:
    share = np.where(tokens > 0, tokens / tokens.sum(), 0.0)
    raised = np.where(share > 0, np.maximum(share, 1e-300) ** exponent, 0.0)
    return raised / raised.sum()


def entropy(p: np.ndarray) -> float:
    p = p[p > 0]
    return float(-(p * np.log(p)).sum())


def bisect(holds: Callable[[float], bool], steps: int = 60) -> float:
    """The smallest exponent in 0..1 from which a condition holds; 1 if it never does."""
    if holds(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def mixing_exponent(
    tokens: np.ndarray, budget: float, max_passes: float | None = None, target_entropy: float | None = None
) -> float:
    """The exponent for a repetition limit, an entropy in nats, or the larger one for both."""
    exponent = 0.0
    if max_passes is not None:
        some = np.maximum(tokens, 1)
        exponent = bisect(lambda e: bool((weights(tokens, e) * budget / some).max() <= max_passes))
    if target_entropy is not None:
        exponent = max(exponent, bisect(lambda e: entropy(weights(tokens, e)) <= target_entropy))
    return exponent


def _order(seed: int, block: Column) -> Column:
    """A document's place in one block's permutation, a number of 52 random bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), block, "doc_id", "text"), 12)


def mix_sources(
    documents: DataFrame,
    budget: float | None = None,
    max_passes: float | None = 4.0,
    target_entropy: float | None = None,
    seed: int = 11,
    max_sources: int = 100_000,
) -> DataFrame:
    """Add ``n_tokens``, ``pass`` and ``position`` (0 to 1) to the uses of every document.

    ``budget`` is in tokens and defaults to those of the corpus. The weights of up to
    ``max_sources`` sources are worked out on the driver; more raise an error.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    added = ["n_tokens", "pass", "position"]
    own = [c for c in documents.columns if c.lower() not in added]
    n_tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    whole_row = F.struct(F.lit(0).alias("no column"), *[F.col(f"`{c}`") for c in own]).alias("own")
    rows = documents.select(whole_row, "source", "doc_id", "text", n_tokens.alias("n_tokens"), _order(seed, F.lit(-1)).alias("last order"))
    bucket = F.shiftright("last order", 40).cast("int")
    totals = rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    sources = totals.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy("source").limit(max_sources + 1).collect()
    if len(sources) > max_sources:
        raise ValueError(f"more than {max_sources} sources; group them before mixing")
    tokens = np.array([r.tokens for r in sources], dtype=float)
    passes = np.zeros(len(tokens))
    if tokens.sum():
        budget = tokens.sum() if budget is None else budget
        passes = weights(tokens, mixing_exponent(tokens, budget, max_passes, target_entropy)) * budget / np.maximum(tokens, 1)
    plan = documents.sparkSession.createDataFrame(
        [(r.source, float(p), int(p), float((p - int(p)) * r.tokens)) for r, p in zip(sources, passes)],
        f"mixed {documents.schema['source'].dataType.simpleString()}, passes double, whole int, rest double",
    )
    # The last block of a source ends inside one bucket of its order.
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("bucket")) - F.col("tokens")
    ends = (
        totals.withColumn("before", before)
        .join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("mixed")))
        .where("before < rest")
        .groupBy("mixed", "passes", "whole", "rest")
        .agg(F.max(F.struct("bucket", "before")).alias("end"))
    )
    plan = plan.join(ends.select(F.col("mixed").alias("ending"), "end"), F.col("mixed").eqNullSafe(F.col("ending")), "left")
    planned = rows.join(F.broadcast(plan.drop("ending")), F.col("source").eqNullSafe(F.col("mixed")))
    fraction = F.col("order") / F.lit(float(1 << 52))

    whole = planned.where("whole > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("whole") - 1)))
    whole = whole.withColumn("order", _order(seed, F.col("pass")))
    last = planned.withColumns({"pass": F.col("whole"), "order": F.col("last order")})
    # The documents there are put in order without their texts, to find the last one that fits. A
    # source that would have no use at all keeps its first document, even if that is too long.
    so_far = F.sum("n_tokens").over(
        Window.partitionBy("source").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    edge = last.where(bucket == F.col("end.bucket")).select("source", "order", "doc_id", "n_tokens", "whole", "rest", "end.before")
    edge = edge.withColumn("so far", so_far + F.col("before")).where("`so far` <= rest OR whole = 0 AND `so far` = n_tokens")
    cut = edge.groupBy(F.col("source").alias("cut source")).agg(F.max(F.struct("order", "doc_id")).alias("cut"))
    fits = last.where(bucket <= F.col("end.bucket")).join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("cut source")), "left")
    fits = fits.where((bucket < F.col("end.bucket")) | (F.struct("order", "doc_id") <= F.col("cut"))).drop("cut source", "cut")
    used = whole.unionByName(fits)
    position = (F.col("pass") + fraction) / F.col("passes")
    return used.select(*[F.col(f"own.`{c}`").alias(c) for c in own], "n_tokens", "pass", position.alias("position"))
