"""Prepares the documents of a data folder for training, stage by stage.

Each stage takes what the one before kept. The first four return documents with all
their columns; the last returns every use of a document in the mixed training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.llm import benchmark_overlap, mixing, quality_forest, simhash, surrogates
from folio.session import fresh_path
from folio.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules or the forest reject."""
    return quality_forest.good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return benchmark_overlap.clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str, key: str = "folio") -> DataFrame:
    """Replace personal data by surrogates. Give a secret key outside of trials."""
    return surrogates.replace_personal_data(docs, key).select(*[f"`{c}`" for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights, in at most four passes over each."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", hide_personal_data),
    ("source mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
