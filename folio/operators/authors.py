"""Author records: newest revisions, names, birth years and cross-table key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.arrays import author_keys
from folio.functions.dates import birth_year, created_timestamp
from folio.functions.text import normalize_text
from folio.operators.cleaning import ANALYSIS_FIELDS, CleaningRules, valid_records, with_publish_year
from folio.operators.relational import semi_join, splittable_key

AUTHOR_FIELDS = ["key", "name", "birth_date", "death_date", "revision"]


def latest_author_records(authors: DataFrame, fields: list[str] = AUTHOR_FIELDS) -> DataFrame:
    """The highest-revision row of each author key.

    ``max_by`` is an ordinary aggregate with a map-side partial step, so a key
    with many revisions is reduced per task before the shuffle.
    """
    others = [f for f in fields if f not in ("key", "revision")]
    newest = authors.groupBy("key").agg(
        F.max_by(F.struct(*others), "revision").alias("_r"), F.max("revision").alias("revision")
    )
    return newest.select("key", *[F.col(f"_r.{f}").alias(f) for f in others], "revision").select(*fields)


def author_birth_years(authors: DataFrame) -> DataFrame:
    """Birth year (first standalone run of four ASCII digits) per author key."""
    latest = latest_author_records(authors, ["key", "birth_date", "revision"])
    return latest.select("key", "birth_date", birth_year(F.col("birth_date")).alias("birth_year"))


def shared_author_names(authors: DataFrame) -> DataFrame:
    """Normalised names held by two or more distinct author keys."""
    latest = latest_author_records(authors, ["key", "name", "revision"])
    named = latest.select("key", normalize_text(F.col("name")).alias("name_norm")).where(
        F.col("name_norm").isNotNull()
    )
    return (
        named.groupBy("name_norm")
        .agg(F.count_distinct("key").alias("key_count"))
        .where(F.col("key_count") >= 2)
    )


def dangling_author_refs(editions: DataFrame, authors: DataFrame) -> DataFrame:
    """Author keys cited by edition rows but absent from the author table.

    Citations are counted per key first (partial aggregation absorbs a hot key),
    then the per-key counts meet the distinct author keys in an anti join.
    """
    cited = editions.select(F.explode(author_keys("authors")).alias("author"))
    counts = cited.groupBy("author").agg(F.count(F.lit(1)).alias("edition_rows"))
    known = authors.select(F.col("key").alias("author")).distinct()
    return counts.join(known, "author", "left_anti")


def editions_with_known_authors(editions: DataFrame, authors: DataFrame) -> DataFrame:
    """Edition rows (repeats kept) naming at least one known author key.

    Whether a row qualifies depends only on its author list, so the test runs on
    distinct author lists: explode each list, semi-join its keys to the author
    table, and keep the lists with a hit. The edition rows then semi-join those
    lists, which neither multiplies rows nor needs a row identifier.
    """
    lists = editions.select("authors").where(F.size(author_keys("authors")) > 0).distinct()
    exploded = lists.select("authors", F.explode(author_keys("authors")).alias("author"))
    known = authors.select(F.col("key").alias("author"))
    hits = semi_join(exploded, known, "author").select("authors").distinct()
    return semi_join(editions, hits, "authors").select("key", "title")


def with_author_values(books: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Add to every book an array with one value for each element of ``authors``, in order.

    ``values`` has one row (key, ``column``) per author key; other elements get NULL. Each
    distinct author list is looked up once and then joined to its books, so no book is
    lost or multiplied.
    """
    lists = books.select("authors").distinct()
    elements = lists.select("authors", F.posexplode("authors").alias("_place", "_author"))
    found = elements.withColumn("key", F.col("_author.key")).join(splittable_key(values, "key"), "key", "left")
    ordered = F.array_sort(F.collect_list(F.struct("_place", column)))
    back = found.groupBy("authors").agg(F.transform(ordered, lambda e: e[column]).alias(column))
    empty = F.array().cast(back.schema[column].dataType)
    joined = books.join(splittable_key(back, "authors"), "authors", "left")
    return joined.withColumn(column, F.coalesce(column, empty))


def catalog_with_author_names(books: DataFrame, authors: DataFrame) -> DataFrame:
    """The curated catalog with each author's newest stored name in place of the key."""
    names = latest_author_records(authors, ["key", "name", "revision"]).select("key", F.col("name").alias("author_names"))
    named = with_author_values(books, names, "author_names")
    return named.select("title", "author_names", "genres", "number_of_pages", "publish_year")


def author_persons(authors: DataFrame) -> DataFrame:
    """(key, person): the smallest key of the author records that seem to be one person.

    Keys belong together if their normalised names are equal and their birth years do not differ.
    """
    latest = latest_author_records(authors, ["key", "name", "birth_date", "revision"]).select(
        "key", normalize_text(F.col("name")).alias("name_norm"), birth_year(F.col("birth_date")).alias("birth_year")
    )
    same = latest.groupBy("name_norm").agg(
        F.min("key").alias("_first"), F.min("birth_year").alias("_lo"), F.max("birth_year").alias("_hi")
    )
    one_person = F.col("_lo").isNull() | (F.col("_lo") == F.col("_hi"))
    persons = latest.join(splittable_key(same.where(one_person), "name_norm"), "name_norm", "left")
    return persons.select("key", F.coalesce("_first", "key").alias("person"))


def unify_duplicate_authors(books: DataFrame, authors: DataFrame) -> DataFrame:
    """The catalog's source fields with one key per person; records that become equal are one."""
    found = with_author_values(books.select(*ANALYSIS_FIELDS), author_persons(authors), "person")

    def unified(author, person):
        return F.when(author.isNotNull(), F.struct(F.coalesce(person, author["key"]).alias("key")))

    return found.withColumn("authors", F.zip_with("authors", "person", unified)).select(*ANALYSIS_FIELDS).distinct()


def author_names_at_creation(editions: DataFrame, authors: DataFrame) -> DataFrame:
    """Under which name each author was on record when an edition was created.

    A revision counts from the time of its ``last_modified`` on. Each author's revisions are gathered
    in one row, and an edition takes the newest of them that is not younger than itself, so an
    author of very many editions needs no ordered pass over them: any task can look up its share.
    """
    valid_from = created_timestamp(F.col("last_modified.value")).alias("valid_from")
    saved = authors.select(F.col("key").alias("author"), F.struct(valid_from, "revision", "name").alias("saved"))
    history = saved.where("saved.valid_from IS NOT NULL").groupBy("author").agg(F.collect_set("saved").alias("history"))
    cited = editions.select("key", created_timestamp(F.col("created.value")).alias("created_ts"), F.explode(author_keys("authors")).alias("author"))
    then = F.array_max(F.filter("history", lambda h: h["valid_from"] <= F.col("created_ts")))
    found = cited.distinct().join(history, "author", "left").withColumn("then", then)
    return found.select("key", "created_ts", "author", "then.name", "then.revision")


def editions_before_author_birth(editions: DataFrame, authors: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Valid editions published before one of their authors was born: a wrong link or a wrong date."""
    rows = editions.select("key", *ANALYSIS_FIELDS[:-1], F.col("created.value").alias("created"))
    rows = with_publish_year(valid_records(rows, rules)).select("key", "publish_year", F.explode(author_keys("authors")).alias("author"))
    born = latest_author_records(authors, ["key", "name", "birth_date", "revision"])
    born = born.select(F.col("key").alias("author"), "name", birth_year(F.col("birth_date")).alias("birth_year"))
    early = rows.join(born.where("birth_year IS NOT NULL"), "author").where("publish_year < birth_year")
    return early.select("key", "author", "name", "birth_year", "publish_year").distinct()
