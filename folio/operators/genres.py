"""Standard spellings of genres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.text import genre_forms


def standardize_genres(books: DataFrame) -> DataFrame:
    """Each genre text with the most common spelling of its form and the form's book count.

    Books are first counted per distinct genre list, so the forms are worked out once for
    each list.
    """
    lists = books.groupBy("genres").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.zip_with("genres", "forms", lambda genre, form: F.struct(genre.alias("genre"), form.alias("form")))
    lists = lists.select("n", "genres", genre_forms("genres").alias("forms")).select("n", pairs.alias("pairs"))
    spellings = (
        lists.select("n", F.explode(F.array_distinct("pairs")).alias("p"))
        .where("p.form IS NOT NULL")
        .groupBy("p.genre", "p.form")
        .agg(F.sum("n").alias("n"))
    )
    standard = spellings.groupBy("form").agg(F.min(F.struct(-F.col("n"), "genre"))["genre"].alias("standard"))
    forms = lists.select("n", F.explode(F.array_distinct("pairs.form")).alias("form")).groupBy("form").agg(F.sum("n").alias("book_count"))
    return spellings.join(standard, "form").join(forms, "form").select("genre", "standard", "book_count")
