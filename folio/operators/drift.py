"""Comparing newly staged dump files with the records held so far, to notice a broken export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.dates import created_date, publish_year
from folio.sources.json_lines import parse_dump_lines

MEASURES = {
    "number_of_pages": F.col,
    "publish_year": lambda _: publish_year(F.col("publish_date")),
    "created_year": lambda _: F.year(created_date(F.col("created.value"))),
}


def _measured(records: DataFrame, *carried: str) -> DataFrame:
    """``measure``, ``value`` and ``n`` records with it, so that each value is one row from here on."""
    pairs = [F.struct(F.lit(name).alias("measure"), value(name).cast("long").alias("value")) for name, value in MEASURES.items()]
    rows = records.select(*carried, F.explode(F.array(*pairs)).alias("m")).select(*carried, "m.*")
    return rows.groupBy(*carried, "measure", "value").agg(F.count("*").alias("n"))


def _shares(rows: DataFrame, *group: str) -> DataFrame:
    """The share of non-NULL values up to each value, and below it."""
    up_to = F.sum("n").over(Window.partitionBy(*group).orderBy("value"))
    total = F.sum("n").over(Window.partitionBy(*group))
    shares = rows.where("value IS NOT NULL").withColumns({"up to": up_to, "total": total})
    return shares.select(*group, "value", (F.col("up to") / F.col("total")).alias("upto"), ((F.col("up to") - F.col("n")) / F.col("total")).alias("below"))


def dump_drift(editions: DataFrame, lines: DataFrame) -> DataFrame:
    """How far each staged file's page counts and years are from those of the editions.

    ``distance`` is the largest difference between the shares of values up to any number (the
    Kolmogorov-Smirnov distance). It is reached at or just below a value of the file, so
    each file only looks up its own values among those of the editions.
    """
    good, _ = parse_dump_lines(lines)
    of_file, of_catalog = _measured(good, "file_name"), _measured(editions)
    missing = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)) / F.sum("n")
    looked_up = of_file.select("measure", "value", F.lit(0).alias("n")).distinct()
    catalog = _shares(of_catalog.unionByName(looked_up).groupBy("measure", "value").agg(F.sum("n").alias("n")).where("value IS NOT NULL"), "measure")
    far = F.greatest(F.abs(F.col("f.upto") - F.col("c.upto")), F.abs(F.col("f.below") - F.col("c.below")))
    distance = _shares(of_file, "file_name", "measure").alias("f").join(catalog.alias("c"), ["measure", "value"]).groupBy("file_name", "measure").agg(F.max(far).alias("distance"))
    files = lines.select("file_name").distinct().select("file_name", F.explode(F.array(*map(F.lit, MEASURES))).alias("measure"))
    return (
        files.join(of_file.groupBy("file_name", "measure").agg(missing.alias("missing_share")), ["file_name", "measure"], "left")
        .join(of_catalog.groupBy("measure").agg(missing.alias("catalog_missing_share")), "measure", "left")
        .join(distance, ["file_name", "measure"], "left")
        .select("file_name", "measure", "missing_share", "catalog_missing_share", "distance")
    )
