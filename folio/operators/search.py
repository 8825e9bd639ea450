"""Searching works by the words of their titles and authors, most relevant first.

The index is a table with a row for each word of each work. It holds all that ranking needs, so a
search reads the rows of its own words and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import split_words
from folio.operators.relational import top_k_per_group

SATURATION, LENGTH_SHARE = 1.2, 0.75  # how soon repeats stop to matter, and how much long texts are held back


def index_works(works: DataFrame, latest_authors: DataFrame) -> DataFrame:
    """``word``, ``work``, ``title``, ``weight`` of every word in every work.

    ``weight`` is the BM25 score that the work gets for a search with this word. A work's words come
    from its title and the names of its authors.
    """
    names = latest_authors.select(F.col("key").alias("author"), "name")
    listed = works.select("work", F.explode("authors").alias("author")).join(names, "author").select("work", F.col("name").alias("text"))
    texts = works.select("work", F.col("title").alias("text")).unionByName(listed)
    words = texts.select("work", F.explode(split_words("text")).alias("word")).groupBy("work", "word").agg(F.count("*").alias("uses"))
    lengths = words.groupBy("work").agg(F.sum("uses").alias("length"))
    holding = words.groupBy("word").agg(F.count("*").alias("works"))
    n_works = works.agg(F.count("*")).scalar()
    mean = F.try_divide(lengths.agg(F.sum("length")).scalar(), n_works)
    rarity = F.log1p((n_works - F.col("works") + 0.5) / (F.col("works") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean)
    weight = rarity * (SATURATION + 1) * F.col("uses") / (F.col("uses") + damping)
    return words.join(lengths, "work").join(holding, "word").join(works.select("work", "title"), "work").select("word", "work", "title", weight.alias("weight"))


def search(spark: SparkSession, index: DataFrame, searches: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most relevant works for each search, by ``position``; ties go by work."""
    asked = spark.createDataFrame([(s,) for s in searches], "search string").distinct()
    asked = asked.select("search", F.explode(F.array_distinct(split_words("search"))).alias("word"))
    found = index.join(F.broadcast(asked), "word").groupBy("search", "work").agg(F.first("title").alias("title"), F.round(F.sum("weight"), 6).alias("score"))
    ranked = top_k_per_group(found, ["search"], [F.desc("score"), F.asc("work")], k, item_col="work", rank_col="position")
    return ranked.select("search", F.col("position").cast("int"), "work", "title", "score")
