"""Approximate views meet their stated bounds; learned fill-ins beat naive baselines."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from folio.operators import approx as A
from folio.operators import learning as L
from folio.operators import reports as R
from folio.plans.catalog import curated_catalog
from folio.sources.tables import read_table


def test_approx_bounds(spark, sf_small):
    books = curated_catalog(spark, sf_small).cache()
    exact = {r.publish_year: r.author_count for r in R.authors_per_publish_year(books).collect()}
    approx = {r.publish_year: r.approx_author_count for r in A.approx_authors_per_year(books).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[y] - exact[y]) <= 0.05 * exact[y] for y in exact)
    pages = sorted(r[0] for r in books.select("number_of_pages").collect())
    n = len(pages)
    for r in A.approx_page_quantiles(books).collect():
        le = sum(p <= r.pages for p in pages) / n
        lt = sum(p < r.pages for p in pages) / n
        assert le >= r.quantile - 0.01 and lt <= r.quantile + 0.01
    bridge = {r.genre: r.book_count for r in R.explode_genres(books).groupBy("genre").agg(F.count(F.lit(1)).alias("book_count")).collect()}
    total = sum(bridge.values())
    heavy = {r.genre: r.approx_count for r in A.approx_top_genres(books).collect()}
    assert {g for g, c in bridge.items() if c >= 0.05 * total} <= heavy.keys()
    assert all(bridge[g] >= 0.04 * total and abs(heavy[g] - bridge[g]) <= 0.01 * bridge[g] for g in heavy)


def test_sample_is_seeded_subset(spark, sf_small):
    books = curated_catalog(spark, sf_small)
    a = A.sample_catalog(books, 0.1, seed=3)
    b = A.sample_catalog(books.repartition(7), 0.1, seed=3)
    n = books.count()
    rows_a = sorted(map(repr, a.collect()))
    assert rows_a == sorted(map(repr, b.collect()))
    assert abs(len(rows_a) - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5 + 1
    assert a.exceptAll(books.select(*a.columns)).count() == 0


def test_genre_model_learns_a_real_signal(spark):
    # Made-up records: the words of a title decide the genre, plus noise words.
    import random

    rng = random.Random(5)
    cues = {"Poetry": ["verse", "sonnet", "ode"], "History": ["war", "empire", "century"], "Cooking": ["bread", "soup", "kitchen"]}
    noise = ["the", "old", "red", "house", "river", "story", "night"]
    rows = []
    for i in range(600):
        genre = rng.choice(list(cues))
        words = [rng.choice(cues[genre])] + rng.sample(noise, 3)
        rng.shuffle(words)
        rows.append((f"k{i}", " ".join(words), None, [genre] if i % 10 else None))
    records = spark.createDataFrame(rows, "key string, title string, subjects array<string>, genres array<string>")
    train_rows = L.training_rows(records)
    train = train_rows.where(F.pmod(F.xxhash64("key"), F.lit(4)) != 0)
    test = train_rows.where(F.pmod(F.xxhash64("key"), F.lit(4)) == 0)
    labels, model = L.fit_genre_model(train)
    pred = L.suggest_genres(labels, model, test.select("key", "title", "subjects"))
    scored = pred.join(test.select("key", "label_text"), "key")
    accuracy = scored.agg(F.avg((F.col("suggested_genre") == F.col("label_text")).cast("double"))).first()[0]
    majority = train.groupBy("label_text").count().orderBy(F.desc("count")).first()["label_text"]
    base = test.agg(F.avg((F.col("label_text") == F.lit(majority)).cast("double"))).first()[0]
    assert accuracy > 0.9 > base


def test_genre_model_equals_plain_naive_bayes(spark):
    # Made-up titles; every one of 1,500 genres has a word of its own.
    texts = [(f"own{i} common word{i % 7} word{i % 3}", f"genre {i:04}") for i in range(1500)]
    texts += [("common common", "genre 0003"), ("", "genre 0004"), (None, "genre 0004")]
    rows = [(f"k{i}", t, None, [g]) for i, (t, g) in enumerate(texts)]
    rows += [("n1", "own1234 common", None, None), ("n2", "never seen", None, None), ("n3", None, None, None), ("n4", "common", ["own77", None], None)]
    records = spark.createDataFrame(rows, "key string, title string, subjects array<string>, genres array<string>")
    got = {r.key: (r.suggested_genre, r.confidence) for r in L.genre_classifier(records).collect()}
    words, size = defaultdict(Counter), 1 << 16
    for text, genre in texts:
        words[genre].update((text or "").split())
    docs = Counter(g for _, g in texts)
    for key, said in {"n1": ["own1234", "common"], "n2": ["never", "seen"], "n3": [], "n4": ["common", "own77"]}.items():
        odds = {g: docs[g] + 1.0 for g in docs}
        for g in odds:
            for w in said:
                odds[g] *= (words[g][w] + 1) / (words[g].total() + size)
        best = min(odds, key=lambda g: (-odds[g], -docs[g], g))
        assert got[key] == (best, pytest.approx(odds[best] / sum(odds.values()), rel=1e-6))
    unknown = L.genre_classifier(records.where("genres IS NULL")).collect()
    assert len(unknown) == 4 and {r.suggested_genre for r in unknown} == {None}


def test_genre_suggestions_cover_missing_records(spark, sf_small):
    editions = read_table(spark, sf_small, "editions")
    got = L.genre_classifier(editions).cache()
    missing = editions.where(F.col("genres").isNull()).count()
    assert got.count() == missing
    assert got.where(F.col("suggested_genre").isNull() | ~F.col("confidence").between(0, 1)).count() == 0


def test_page_estimates_beat_catalog_median(spark, sf_small):
    editions = read_table(spark, sf_small, "editions")
    known = editions.where(F.col("number_of_pages").between(21, 5000))
    hidden = known.where(F.pmod(F.xxhash64("key"), F.lit(10)) == 0)
    masked = editions.join(hidden.select("key").distinct(), "key", "left_anti").unionByName(
        hidden.withColumn("number_of_pages", F.lit(None).cast("bigint"))
    )
    est = L.page_count_imputation(masked).join(hidden.select("key", F.col("number_of_pages").alias("truth")).dropDuplicates(["key"]), "key")
    median = known.approxQuantile("number_of_pages", [0.5], 0.001)[0]
    err = est.agg(F.avg(F.abs(F.col("estimated_pages") - F.col("truth")))).first()[0]
    base = est.agg(F.avg(F.abs(F.lit(median) - F.col("truth")))).first()[0]
    assert err < base
