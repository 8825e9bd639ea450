"""Shared plan fragments: the curated catalog and the latest author records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators.cleaning import CleaningRules, clean_catalog
from folio.sources.tables import EDITIONS, read_table


def curated_catalog(spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """The curated catalog cleaned fresh from the staged ``editions`` table."""
    return clean_catalog(read_table(spark, data_dir, EDITIONS), rules)
