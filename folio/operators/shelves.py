"""Books per library shelf through the genre-to-shelf map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.arrays import distinct_present


def books_per_shelf(books: DataFrame, shelf_map: DataFrame) -> DataFrame:
    """Records per shelf name of the map, and under NULL those that belong to no shelf.

    A record belongs to every shelf whose label equals one of its genres exactly.
    Records are counted per distinct set of genres first, so only those sets, and
    not the records, meet the map.
    """
    named = shelf_map.where("shelf_name IS NOT NULL").select("genre_label", F.col("shelf_name").alias("shelf"))
    sets = books.groupBy(F.array_sort(distinct_present("genres")).alias("genres")).agg(F.count(F.lit(1)).alias("n"))
    shelves = (
        sets.select("genres", "n", F.explode_outer("genres").alias("genre_label"))
        .join(named.distinct(), "genre_label", "left")
        .groupBy("genres", "n")
        .agg(F.collect_set("shelf").alias("shelves"))
    )
    found = shelves.select(F.explode_outer("shelves").alias("shelf"), "n")
    listed = named.select("shelf").distinct().selectExpr("shelf", "0L AS n")
    none = books.sparkSession.createDataFrame([(None, 0)], "shelf string, n long")
    return found.unionByName(listed).unionByName(none).groupBy("shelf").agg(F.sum("n").alias("book_count"))
