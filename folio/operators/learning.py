"""Learned fill-ins for the catalog: genre suggestions and page-count estimates.

Both are distributed Spark jobs: the genre model is multinomial naive Bayes over
hashed words, counted with an aggregation over the records, and page estimates are
medians of similar records from a mergeable quantile sketch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.relational import splittable_key


def genre_label(genre) -> "F.Column":
    """Canonical genre label: trimmed, lower-cased, trailing full stops removed."""
    g = F.lower(F.trim(genre))
    return F.regexp_replace(g, r"[.\s]+$", "")


def _text(records: DataFrame) -> DataFrame:
    subjects = F.coalesce(F.array_join("subjects", " "), F.lit(""))
    return records.withColumn("_text", F.concat_ws(" ", F.coalesce("title", F.lit("")), subjects))


def training_rows(records: DataFrame) -> DataFrame:
    """One row per (record, canonical genre) for records with a genre list."""
    labelled = records.where(F.col("genres").isNotNull()).select(
        "key", "title", "subjects", F.explode(F.array_distinct(F.transform("genres", genre_label))).alias("label_text")
    )
    return _text(labelled.where(F.col("label_text").isNotNull() & (F.col("label_text") != "")))


def bounded_training_rows(train: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` training rows, picked by hash."""
    return train.orderBy(F.xxhash64("key", "label_text"), "key", "label_text").limit(max_rows)


def _features(text, num_features: int) -> "F.Column":
    """The hashed words of a text, repeats included."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(num_features)).cast("int"))


@dataclass(frozen=True)
class GenreModel:
    """Log weights of a multinomial naive Bayes model; only words seen with a genre take up room."""

    num_features: int
    prior: np.ndarray  # of every genre
    length: np.ndarray  # what every word costs a genre that it was never seen with
    start: np.ndarray  # where the entries of each hashed word begin
    genre: np.ndarray
    gain: np.ndarray  # what the word is worth to that genre beyond an unseen one

    def likeliest(self, features: np.ndarray) -> tuple[int, float]:
        """The most probable genre of a text with these words, and its probability."""
        score = self.prior - len(features) * self.length
        for f in features:
            at = slice(self.start[f], self.start[f + 1])
            score[self.genre[at]] += self.gain[at]
        best = int(score.argmax())
        return best, float(1 / np.exp(score - score[best]).sum())


def fit_genre_model(train: DataFrame, num_features: int = 1 << 16, smoothing: float = 1.0) -> tuple[list[str], GenreModel]:
    """Fit multinomial naive Bayes to the hashed words of ``training_rows``.

    Returns (labels, model): the canonical genres, most common first, and their weights. Words are
    counted in Spark; the driver gets one row for every genre and word seen together, at most as many
    as the training rows have words. So bound the rows, not the genres.
    """
    document = F.array(F.lit(-1))  # counts the rows of each genre along with its words
    found = train.select("label_text", F.explode(F.concat(document, _features("_text", num_features))).alias("feature"))
    counts = found.groupBy("label_text", "feature").agg(F.count(F.lit(1)).alias("n")).toPandas()
    rows = counts[counts.feature < 0].sort_values(["n", "label_text"], ascending=[False, True])
    labels = rows.label_text.tolist()
    words = counts[counts.feature >= 0].sort_values(["feature", "label_text"])
    genre = words.label_text.map({g: i for i, g in enumerate(labels)}).to_numpy(np.int32)
    n = words.n.to_numpy(float)
    length = np.log(np.bincount(genre, n, len(labels)) + smoothing * num_features)
    start = np.searchsorted(words.feature.to_numpy(), np.arange(num_features + 1))
    prior = np.log(rows.n.to_numpy(float) + smoothing)
    return labels, GenreModel(num_features, prior, length - np.log(smoothing), start, genre, np.log(n / smoothing + 1))


def suggest_genres(labels: list[str], model: GenreModel, records: DataFrame) -> DataFrame:
    """Most likely canonical genre and its probability for each record; NULL if no genre is known."""
    shared = records.sparkSession.sparkContext.broadcast((labels, model))

    @F.pandas_udf("suggested_genre string, confidence double")
    def judge(features: pd.Series) -> pd.DataFrame:
        names, weights = shared.value
        found = [weights.likeliest(f) if names else (None, None) for f in features]
        return pd.DataFrame({"suggested_genre": [names[g] if names else None for g, _ in found], "confidence": [c for _, c in found]})

    scored = _text(records).select("key", "title", judge(_features("_text", model.num_features)).alias("found"))
    return scored.select("key", "title", "found.*")


def genre_classifier(editions: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Suggest a genre for every edition whose genre list is missing, learning
    from the titles and subjects of editions that have one.

    The model learns from at most ``max_rows`` (record, genre) rows, whatever the catalog's size,
    and can suggest every genre among them.
    """
    records = editions.select("key", "title", "subjects", "genres")
    labels, model = fit_genre_model(bounded_training_rows(training_rows(records), max_rows))
    missing = records.where(F.col("genres").isNull()).select("key", "title", "subjects")
    return suggest_genres(labels, model, missing)


# Groupings of similar records tried in order when estimating page counts:
# editions of the same book (same exact title and author list) first.
SIMILAR_RECORDS = [("same_book", ["title", "authors"])]


def page_count_imputation(
    editions: DataFrame,
    lo: int = 21,
    hi: int = 5000,
    tiers: list[tuple[str, list[str]]] | None = None,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate page counts that are missing or implausible (outside lo..hi).

    The estimate is the median plausible page count of the first grouping in
    ``tiers`` that holds other records with a plausible count (by default,
    editions of the same book: same title and author list), else the median of
    the whole catalog. Medians come from ``percentile_approx`` sketches merged
    per group, so a very large group costs one sketch, not a sort, and each
    group table is joined back once per tier. The first column of a grouping is a
    text or an array; records that share a very common one are spread over tasks.
    """
    tiers = SIMILAR_RECORDS if tiers is None else tiers
    needed = sorted({c for _, cols in tiers for c in cols})
    rows = editions.select("key", "number_of_pages", *needed)
    plausible = F.col("number_of_pages").between(lo, hi)
    good = rows.where(plausible)
    est = rows.where(~F.coalesce(plausible, F.lit(False)))
    basis = F.lit(None).cast("string")
    value = F.lit(None).cast("bigint")
    for i, (name, cols) in enumerate(tiers):
        med = good.groupBy(*cols).agg(F.percentile_approx("number_of_pages", 0.5, accuracy).alias(f"_m{i}"))
        est = est.join(splittable_key(med, cols[0]), cols, "left")
        basis = F.when(basis.isNull() & F.col(f"_m{i}").isNotNull(), F.lit(name)).otherwise(basis)
        value = F.coalesce(value, F.col(f"_m{i}"))
    overall = good.agg(F.percentile_approx("number_of_pages", 0.5, accuracy)).scalar()
    return est.select(
        "key",
        "number_of_pages",
        F.coalesce(value, overall).cast("bigint").alias("estimated_pages"),
        F.coalesce(basis, F.lit("catalog")).alias("basis"),
    )
