"""Reports over the curated catalog.

Each function takes the curated catalog (see
:func:`folio.operators.cleaning.clean_catalog`) and returns a small DataFrame.
Counting reports aggregate with partial (map-side) aggregation before their
shuffle, so a hot genre, author or month is combined per task first; distinct
counts are planned by Spark as two aggregation stages keyed first by
(group, value), which spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.arrays import author_keys, distinct_present, pair_rows
from folio.functions.dates import publish_month
from folio.operators.relational import rows_at_max, semi_join, top_k, top_k_per_group, splittable_key



def explode_genres(books: DataFrame) -> DataFrame:
    """The genre bridge: one row per genre element (repeats kept, NULL kept)."""
    return books.select(F.explode("genres").alias("genre"), "title")


def longest_books(books: DataFrame) -> DataFrame:
    """Every record tied for the largest page count, with its title."""
    return rows_at_max(books, "number_of_pages").select("title", "number_of_pages")


def genre_counts(books: DataFrame) -> DataFrame:
    return explode_genres(books).groupBy("genre").agg(F.count(F.lit(1)).alias("book_count"))


def top_genres(books: DataFrame, k: int = 5) -> DataFrame:
    """The k genres with the most bridge rows; ties by genre, NULL first."""
    return top_k(genre_counts(books), [F.desc("book_count"), F.asc_nulls_first("genre")], k)


def repeated_titles(books: DataFrame) -> DataFrame:
    """Every record whose exact title is carried by at least two records."""
    repeated = books.groupBy("title").count().where(F.col("count") > 1).select("title")
    return semi_join(books, splittable_key(repeated, "title"), "title").select("authors", "title")


def titles_with_many_editions(books: DataFrame, above: int = 1) -> DataFrame:
    """Titles carried by more than ``above`` records, with their counts."""
    return (
        books.groupBy("title")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .where(F.col("record_count") > above)
    )


def records_per_publish_year(books: DataFrame) -> DataFrame:
    """Records per publication year, in year order."""
    return (
        books.groupBy("publish_year")
        .agg(F.count("authors").alias("record_count"))
        .orderBy("publish_year")
    )


def author_lists_per_created_month(books: DataFrame) -> DataFrame:
    """Distinct whole author lists (order matters) per creation month."""
    return (
        books.groupBy("created_year", "created_month")
        .agg(F.count_distinct("authors").alias("author_list_count"))
        .orderBy("created_year", "created_month")
    )


def books_per_created_month(books: DataFrame) -> DataFrame:
    """Records per creation month, in calendar order."""
    return (
        books.groupBy("created_year", "created_month")
        .agg(F.count("title").alias("book_count"))
        .orderBy("created_year", "created_month")
    )


def author_rows(books: DataFrame, *extra: str) -> DataFrame:
    """One row per (record, distinct author key); records without keys vanish."""
    return books.select(*extra, F.explode(author_keys("authors")).alias("author"))


def author_counts(books: DataFrame) -> DataFrame:
    return author_rows(books).groupBy("author").agg(F.count(F.lit(1)).alias("book_count"))


def top_authors(books: DataFrame, k: int = 5) -> DataFrame:
    """The k authors on the most records; ties by author key."""
    return top_k(author_counts(books), [F.desc("book_count"), F.asc("author")], k)


def authors_per_publish_year(books: DataFrame) -> DataFrame:
    """Distinct author keys per publication year (years without keys absent)."""
    return (
        author_rows(books, "publish_year")
        .groupBy("publish_year")
        .agg(F.count_distinct("author").alias("author_count"))
        .orderBy("publish_year")
    )


def monthly_publication_activity(books: DataFrame, years: tuple[int, int] = (1950, 1970)) -> DataFrame:
    """Distinct authors and records per publication month within ``years``.

    ``posexplode_outer`` keeps records without authors as one row with a NULL
    position, so the rows at position 0-or-NULL count each record exactly once.
    Two plain aggregations follow: per (year, month, author) the records first
    seen there, then per (year, month) the non-NULL authors and the sum of
    those records. Both combine map-side, and no Expand is needed for the
    distinct count.
    """
    lo, hi = years
    rows = books.where(F.col("publish_year").between(lo, hi)).select(
        "publish_year",
        publish_month(F.col("publish_date")).alias("publish_month"),
        F.posexplode_outer(author_keys("authors")).alias("pos", "author"),
    )
    per_author = rows.groupBy("publish_year", "publish_month", "author").agg(
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("records")
    )
    return (
        per_author.groupBy("publish_year", "publish_month")
        .agg(
            F.count("author").alias("author_count"),
            F.sum("records").cast("bigint").alias("book_count"),
        )
        .orderBy("publish_year", "publish_month")
    )


def top_authors_per_year(books: DataFrame, k: int = 3) -> DataFrame:
    """The k most productive authors of each publication year, ranked 1..k."""
    counts = (
        author_rows(books, "publish_year")
        .groupBy("publish_year", "author")
        .agg(F.count(F.lit(1)).alias("book_count"))
    )
    ranked = top_k_per_group(
        counts, ["publish_year"], [F.desc("book_count"), F.asc("author")], k, item_col="author"
    )
    return ranked.select("publish_year", F.col("rank").cast("int"), "author", "book_count")


def author_book_counts(books: DataFrame, latest_authors: DataFrame) -> DataFrame:
    """Records per author key with the author's current name (NULL if unknown).

    The catalog side is aggregated to one row per key before the join, so a hot
    author is combined map-side and the join sees each key once.
    """
    names = latest_authors.select(F.col("key").alias("author"), "name")
    return author_counts(books).join(names, "author", "left").select("author", "name", "book_count")


def publisher_rows(books: DataFrame, *extra: str) -> DataFrame:
    return books.select(*extra, F.explode(distinct_present("publishers")).alias("publisher"))


def editions_per_publisher(books: DataFrame) -> DataFrame:
    """Records per publisher name (distinct names per record)."""
    return publisher_rows(books).groupBy("publisher").agg(F.count(F.lit(1)).alias("book_count"))


def top_publishers(books: DataFrame, k: int = 10) -> DataFrame:
    return top_k(editions_per_publisher(books), [F.desc("book_count"), F.asc("publisher")], k)


def author_lists_per_publisher(books: DataFrame) -> DataFrame:
    """Distinct whole author lists per publisher."""
    return (
        publisher_rows(books, "authors")
        .groupBy("publisher")
        .agg(F.count_distinct("authors").alias("author_list_count"))
    )


def publishers_per_publish_year(books: DataFrame) -> DataFrame:
    """Distinct publisher names per publication year (0 when none)."""
    rows = books.select("publish_year", F.explode_outer(distinct_present("publishers")).alias("publisher"))
    return rows.groupBy("publish_year").agg(F.count_distinct("publisher").alias("publisher_count"))


def pages_by_genre(books: DataFrame) -> DataFrame:
    """Page statistics per genre over the bridge rows (repeats count twice)."""
    rows = books.select(F.explode("genres").alias("genre"), "number_of_pages")
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("book_count"),
        F.min("number_of_pages").alias("min_pages"),
        F.max("number_of_pages").alias("max_pages"),
        F.avg("number_of_pages").alias("avg_pages"),
    )


def catalog_growth_by_month(books: DataFrame) -> DataFrame:
    """Records added per creation month with a running total.

    The running total is a window over the aggregated months only: at most one
    row per calendar month of the allowed creation range, a fixed bound that
    does not grow with the catalog.
    """
    monthly = books.groupBy("created_year", "created_month").agg(F.count(F.lit(1)).alias("added"))
    w = Window.orderBy("created_year", "created_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative", F.sum("added").over(w)).orderBy("created_year", "created_month")


def genre_pair_counts(books: DataFrame) -> DataFrame:
    """Records holding both genres of each unordered pair of distinct genres."""
    pairs = pair_rows(books, distinct_present("genres"), "genre_a", "genre_b")
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("book_count"))


def coauthor_pairs(books: DataFrame) -> DataFrame:
    """Records listing both authors of each unordered pair of distinct keys."""
    pairs = pair_rows(books, author_keys("authors"), "author_a", "author_b")
    return pairs.groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("book_count"))


def author_publication_span(books: DataFrame) -> DataFrame:
    """Per author key: first and last publication year and the number of records."""
    return (
        author_rows(books, "publish_year")
        .groupBy("author")
        .agg(
            F.min("publish_year").alias("first_year"),
            F.max("publish_year").alias("last_year"),
            F.count(F.lit(1)).alias("book_count"),
        )
    )


def genre_trends_by_decade(books: DataFrame) -> DataFrame:
    """Bridge rows per (publication decade, genre), with each genre's share of
    its decade's bridge rows.

    The decade totals are a second aggregate over the same per-(decade, genre)
    counts (at most one row per decade and genre), joined back on the decade.
    """
    decade = (F.floor(F.col("publish_year") / 10) * 10).cast("int")
    counts = (
        books.select(decade.alias("decade"), F.explode("genres").alias("genre"))
        .groupBy("decade", "genre")
        .agg(F.count(F.lit(1)).alias("book_count"))
    )
    totals = counts.groupBy("decade").agg(F.sum("book_count").alias("_total"))
    return counts.join(totals, "decade").select(
        "decade", "genre", "book_count", (F.col("book_count") / F.col("_total")).alias("share")
    )


def publisher_genre_mix(books: DataFrame) -> DataFrame:
    """Per publisher and genre: bridge rows and the genre's share of the
    publisher's bridge rows, to spot imprints whose records are labelled in bulk.

    Each record counts once per distinct publisher it lists and once per genre
    element. Publisher totals are a second aggregate over the per-(publisher,
    genre) counts, joined back on the publisher.
    """
    rows = books.select(F.explode(distinct_present("publishers")).alias("publisher"), "genres").select(
        "publisher", F.explode("genres").alias("genre")
    )
    counts = rows.groupBy("publisher", "genre").agg(F.count(F.lit(1)).alias("book_count"))
    totals = counts.groupBy("publisher").agg(F.sum("book_count").alias("_total"))
    return counts.join(totals, "publisher").select(
        "publisher", "genre", "book_count", (F.col("book_count") / F.col("_total")).alias("share")
    )


def publisher_output_shifts(books: DataFrame, last_year: int = 2021) -> DataFrame:
    """The year in which each publisher's yearly output changed most.

    A publisher's series runs from its first to its last year, with 0 for gaps, and is cut in two
    where that explains most of its variance. Publishers with a steady output have no such year.
    Counts are aggregated to one row for each year first; a series then has a row for each year.
    """
    counts = publisher_rows(books.where(F.col("publish_year") <= last_year), "publish_year").groupBy("publisher", "publish_year").agg(F.count("*").alias("n"))
    series = counts.groupBy("publisher").agg(
        F.map_from_entries(F.collect_list(F.struct("publish_year", "n"))).alias("counts"),
        F.min("publish_year").alias("first"),
        (F.max("publish_year") - F.min("publish_year") + 1).alias("years"),
        F.sum("n").alias("total"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
    )
    before = Window.partitionBy("publisher").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = series.select("*", F.explode(F.sequence("first", F.col("first") + F.col("years") - 1)).alias("year"))
    years = years.withColumn("sum_before", F.sum(F.coalesce(F.try_element_at("counts", "year"), F.lit(0))).over(before)).where("year > first")
    n_before, n_after = F.col("year") - F.col("first"), F.col("first") + F.col("years") - F.col("year")
    mean_before, mean_after = F.col("sum_before") / n_before, (F.col("total") - F.col("sum_before")) / n_after
    # Both sums of squares times the number of years, so that the larger one is a whole number.
    spread = F.col("squares") * F.col("years") - F.col("total") * F.col("total")
    gained = n_before * n_after * (mean_before - mean_after) * (mean_before - mean_after)
    explained = F.round(gained / spread, 9)
    best = years.where(spread > 0).groupBy("publisher").agg(
        F.max(F.struct(explained.alias("rounded"), -F.col("year"), mean_before.alias("mean_before"), mean_after.alias("mean_after"), (gained / spread).alias("explained"), "year")).alias("b")
    )
    return best.select("publisher", F.col("b.year").alias("shift_year"), "b.mean_before", "b.mean_after", "b.explained")
