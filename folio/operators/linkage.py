"""Linking editions that name no work to the work they most likely belong to.

An edition is compared with every work that has an edition of the same title. How much it says
that authors, publishers, languages, genres or years agree, and how many works share the title, is
learnt from editions whose work is known: for a part of them the work is hidden, and their pairs with
the true work and with others are counted by what agrees. Those counts give each pair its odds,
and the odds of all works that an edition may belong to give the probability of the best one.

Titles are compared by their words, without case and punctuation. A title that very many works
carry says little, so there an author has to agree as well.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.arrays import author_keys, distinct_present
from folio.functions.dates import publish_year
from folio.functions.text import split_words
from folio.session import ensure_checkpoint_dir

LISTS = ["authors", "publishers", "languages", "genres"]
SIGNS = [*LISTS, "year", "works"]
COMMON_TITLE = 200  # works


def _described(editions: DataFrame) -> DataFrame:
    """The newest record of every edition, with what is compared."""
    work = F.try_element_at("works", F.lit(1))["key"]
    values = F.struct(
        work.alias("work"), "title", author_keys("authors").alias("authors"), distinct_present("publishers").alias("publishers"),
        distinct_present(F.transform("languages", lambda l: l["key"])).alias("languages"), distinct_present("genres").alias("genres"), publish_year("publish_date").alias("year"),
    )
    newest = editions.groupBy("key").agg(F.max(F.struct("revision", values.alias("v")))["v"].alias("v")).select("key", "v.*")
    return newest.withColumn("form", F.array_join(split_words("title"), " ")).where("form != ''")


def _pairs(open_editions: DataFrame, linked: DataFrame) -> DataFrame:
    """Every edition with each work it may belong to, and what agrees: 2 yes, 1 unknown, 0 no."""
    together = [F.array_distinct(F.flatten(F.collect_set(c))).alias(f"work_{c}") for c in LISTS]
    works = linked.groupBy("work").agg(*together, F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    titles = linked.groupBy("form", "work").agg(F.flatten(F.collect_set("authors")).alias("by"))
    n_works = titles.groupBy("form").agg(F.count("*").alias("n_works"))
    titles = titles.join(n_works, "form")
    rare = titles.where(F.col("n_works") <= COMMON_TITLE).select("form", "work", "n_works")
    common = titles.where(F.col("n_works") > COMMON_TITLE).select("form", "work", "n_works", F.explode(F.array_distinct("by")).alias("author"))
    by_author = open_editions.select("*", F.explode("authors").alias("author")).join(common, ["form", "author"]).drop("author").dropDuplicates(["key", "work"])
    pairs = open_editions.join(rare, "form").unionByName(by_author).join(works, "work")

    def agree(a: Column, b: Column) -> Column:
        return F.when((F.coalesce(F.size(a), F.lit(0)) < 1) | (F.size(b) < 1), 1).when(F.arrays_overlap(a, b), 2).otherwise(0)

    near = F.col("year").between(F.col("first_year") - 5, F.col("last_year") + 5)
    signs = [agree(F.col(c), F.col(f"work_{c}")).alias(f"sign_{c}") for c in LISTS]
    signs += [F.when(near, 2).when(~near, 0).otherwise(1).alias("sign_year"), F.when(F.col("n_works") == 1, 2).when(F.col("n_works") <= 3, 1).otherwise(0).alias("sign_works")]
    return pairs.select("key", "title", "work", *signs)


def learn_weights(linked: DataFrame, hidden_share: int = 5, max_rows: int = 200_000) -> tuple[float, dict[str, list[float]]]:
    """Log odds of a pair before anything is compared, and what each sign adds to them.

    Of every ``hidden_share`` editions one has its work hidden, up to ``max_rows`` of them."""
    part = F.pmod(F.xxhash64("key"), F.lit(hidden_share)) == 0
    hidden = linked.where(part).orderBy(F.xxhash64("key", F.lit(1))).limit(max_rows)
    truth = hidden.select("key", F.col("work").alias("true_work"))
    pairs = _pairs(hidden.drop("work"), linked.where(~part)).join(truth, "key").withColumn("true", F.col("work") == F.col("true_work"))
    counts = pairs.groupBy("true", *[f"sign_{s}" for s in SIGNS]).count().collect()  # at most 2 x 3^6 rows
    total = {t: sum(r["count"] for r in counts if r["true"] == t) for t in (True, False)}

    def share(sign, level, true):
        return (sum(r["count"] for r in counts if r["true"] == true and r[f"sign_{sign}"] == level) + 1) / (total[true] + 3)

    weights = {s: [math.log(share(s, level, True) / share(s, level, False)) for level in range(3)] for s in SIGNS}
    return math.log((total[True] + 1) / (total[False] + 1)), weights


def link_editions_to_works(editions: DataFrame, least: float = 0.8) -> DataFrame:
    """``key``, ``title``, ``work`` and ``probability`` of editions without a work whose most likely work is
    at least ``least`` likely."""
    ensure_checkpoint_dir(editions.sparkSession)
    described = _described(editions).checkpoint()
    linked = described.where("work IS NOT NULL")
    start, weights = learn_weights(linked)
    pairs = _pairs(described.where("work IS NULL").drop("work"), linked)
    odds = F.exp(sum((F.element_at(F.lit(weights[s]), F.col(f"sign_{s}") + 1) for s in SIGNS), F.lit(start)))
    best = pairs.withColumn("odds", odds).groupBy("key").agg(F.max(F.struct("odds", "work", "title")).alias("best"), F.sum("odds").alias("all"))
    likely = best.select("key", "best.title", "best.work", (F.col("best.odds") / (1 + F.col("all"))).alias("probability"))
    return likely.where(F.col("probability") >= least)
