"""Near-duplicate titles by word-set Jaccard similarity.

An exact set-similarity join in two parts. Two small sets can only be similar if they are
equal or if one has a single word more (for a similarity of 4/5: up to 8 words). Such pairs
come from an equi-join of whole sets with sets that lack one word. It meets no other pairs,
however few different words the titles use.

Larger sets are joined by prefix filtering: with words ordered from
rarest to most common, two sets with Jaccard similarity >= t must share a word
among the first ``n - ceil(t*n) + 1`` words of each (n = set size). Candidate
pairs therefore come from an equi-join on those prefix words, never from all
pairs. Most are dismissed by comparing 64-bit summaries of the two sets, and
the others are verified exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import normalize_text
from folio.operators.relational import splittable_key


def _prefix_length(n, num: int, den: int):
    """n - ceil(num/den * n) + 1 with integer arithmetic."""
    return n - F.floor((n * num + (den - 1)) / den).cast("int") + 1


def _small_size(num: int, den: int) -> int:
    """Up to this size, similar sets differ by one word at most.

    Similar sets of a and b words differ by at most (a + b) * (den - num) / (den + num) words.
    """
    return (den + num - 1) // (den - num) if num < den else 1 << 30


def _small_pairs(sets: DataFrame, num: int, den: int) -> DataFrame:
    """Similar pairs of sets that differ by one word at most."""
    whole, words = sets.select("id", "n", F.array_sort("tokens").alias("words")), F.col("words")
    # With a word less than n, (n - 1) / n is the similarity.
    fewer = F.when((F.col("n") - 1) * den >= F.col("n") * num, F.transform(words, lambda w: F.array_remove(words, w)))
    parts = whole.select("id", "n", F.explode(F.concat(F.array(words), F.coalesce(fewer, F.array()))).alias("words"))
    # The hash comes first in the sort order, and comparing it is quick.
    a = whole.select(F.col("id").alias("x"), F.col("n").alias("nx"), F.xxhash64("words").alias("hash"), "words")
    b = parts.select(F.col("id").alias("y"), F.col("n").alias("ny"), F.xxhash64("words").alias("hash"), "words")
    met = a.join(b, ["hash", "words"]).where((F.col("nx") < F.col("ny")) | (F.col("x") < F.col("y")))
    return met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), (F.col("nx") / F.col("ny")).alias("similarity"))


def _large_pairs(sets: DataFrame, num: int, den: int, above: int) -> DataFrame:
    """Similar pairs of which at least one set has more than ``above`` words."""
    # Every word flips one bit, so sets differ by at least as many words as their summaries by bits.
    bits = F.expr("aggregate(tokens, 0L, (x, w) -> x ^ shiftleft(1L, cast(pmod(xxhash64(w), 64) AS int)))")
    tokens = sets.where(F.col("n") * den > above * num).withColumn("bits", bits)
    freq = tokens.select(F.explode("tokens").alias("t")).groupBy("t").agg(F.count(F.lit(1)).alias("df"))
    ranked = (
        tokens.select("id", "n", "bits", "tokens", F.explode("tokens").alias("t"))
        .join(splittable_key(freq, "t"), "t")
        .select("id", "n", "bits", "tokens", "t", F.struct("df", "t").alias("o"))
    )
    # Keep the word when fewer than prefix-length words of the set come before it.
    w = Window.partitionBy("id").orderBy("o")
    prefixed = ranked.withColumn("pos", F.row_number().over(w)).where(
        F.col("pos") <= _prefix_length(F.col("n"), num, den)
    )
    # Each side carries its word set, so a candidate is verified where it is
    # found; prefix rows are only n - ceil(t*n) + 1 per title.
    a = prefixed.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("bits").alias("bits_a"), "t", F.col("tokens").alias("ta"))
    b = prefixed.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("bits").alias("bits_b"), "t", F.col("tokens").alias("tb"))
    na, nb, i = F.col("na"), F.col("nb"), F.size(F.array_intersect("ta", "tb"))
    near = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) * (den + num) <= (na + nb) * (den - num)
    fit = (F.least(na, nb) * den >= F.greatest(na, nb) * num) & (F.greatest(na, nb) > above)
    # The cases keep the order of the tests, the quick ones first.
    similar = F.when(~near, False).when(~fit | (F.col("a") >= F.col("b")), False).otherwise(i * (den + num) >= (na + nb) * num)
    scored = a.join(b, "t").where(similar).select("a", "b", i.alias("i"), (na + nb - i).alias("u"))
    # Two titles sharing several prefix words meet once per shared word.
    return scored.dropDuplicates(["a", "b"]).select(
        "a", "b", (F.col("i") / F.col("u")).cast("double").alias("similarity")
    )


def similar_pairs(sets: DataFrame, num: int = 4, den: int = 5) -> DataFrame:
    """Pairs (a < b) of ``sets`` rows (``id`` string, ``tokens`` distinct array)
    with Jaccard similarity >= num/den, and that similarity."""
    sized = sets.select("id", "tokens", F.size("tokens").alias("n")).where(F.col("n") > 0)
    small = _small_size(num, den)
    return _small_pairs(sized.where(F.col("n") <= small), num, den).unionAll(_large_pairs(sized, num, den, small))


def title_near_duplicates(books: DataFrame, num: int = 4, den: int = 5) -> DataFrame:
    """Pairs of distinct normalised titles whose word sets are >= num/den similar."""
    titles = books.select(normalize_text(F.col("title")).alias("id")).where(F.col("id").isNotNull()).distinct()
    sets = titles.select("id", F.array_distinct(F.split("id", " ")).alias("tokens"))
    pairs = similar_pairs(sets, num, den)
    return pairs.select(F.col("a").alias("title_a"), F.col("b").alias("title_b"), "similarity")
