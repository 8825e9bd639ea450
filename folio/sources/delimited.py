"""Delimited side tables: CSV files and staged CSV text such as the shelf map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHELF_MAP_SCHEMA = "genre_label string, shelf_name string, shelf_code string"


def scan_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Read delimited text with a header; every column stays a string."""
    return spark.read.option("header", header).option("sep", sep).option("inferSchema", False).csv(path)


def load_shelf_map(shelf_lines: DataFrame) -> DataFrame:
    """Parse the staged genre-to-shelf map into (genre_label, shelf_name, shelf_code).

    Each staged line is parsed with Spark's CSV parser (quoted fields may hold
    commas). The line numbered 1 is the header and blank lines are skipped. White
    space belongs to the value; a missing or empty field is NULL, and fields after
    the third are ignored. A label listed twice keeps both rows.
    """
    body = shelf_lines.where((F.col("line_no") != 1) & F.col("line").rlike(r"(?U)\S"))
    options = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    parsed = body.select(F.from_csv(F.col("line"), SHELF_MAP_SCHEMA, options).alias("r"))
    return parsed.select("r.*")
