"""Profiles of the raw edition records: formats, languages, subjects, works and
groups of records that are the same book under different keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.arrays import distinct_present
from folio.functions.dates import publish_year
from folio.functions.text import fold_trim
from folio.operators.cleaning import ANALYSIS_FIELDS, CleaningRules, valid_records
from folio.operators.relational import top_k


def near_duplicate_groups(editions: DataFrame) -> DataFrame:
    """Groups of raw rows equal in the seven analysis fields but holding at
    least two distinct edition keys.

    Rows are grouped by their title and 128 bits that stand for the other fields, so
    that the shuffles need not carry those.
    """
    rows = editions.select(
        "key",
        "authors",
        "genres",
        "number_of_pages",
        "publish_date",
        "publishers",
        "title",
        F.col("created.value").alias("created"),
    )
    others = [c for c in ANALYSIS_FIELDS if c != "title"]
    # JSON tells nulls and nested values apart; the hash covers bytes that are no valid UTF-8, which JSON replaces.
    record = F.concat(F.to_json(F.struct(*others)), F.xxhash64(*others).cast("string"))
    digest = F.substring(F.unhex(F.sha2(record, 256)), 1, 16)
    groups = rows.select("key", "title", digest.alias("digest")).groupBy("digest", "title").agg(
        F.min("key").alias("first_key"),
        F.count_distinct("key").alias("key_count"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return groups.where(F.col("key_count") >= 2).select("first_key", "key_count", "row_count", "title")


def editions_per_work(editions: DataFrame) -> DataFrame:
    """Distinct edition keys and exact title spellings per work (first listed work)."""
    work = F.try_element_at(F.col("works"), F.lit(1))["key"]
    rows = editions.select(work.alias("work"), "key", "title").where(F.col("work").isNotNull())
    return rows.groupBy("work").agg(
        F.count_distinct("key").alias("edition_count"),
        F.count_distinct("title").alias("title_count"),
    )


def format_breakdown(editions: DataFrame) -> DataFrame:
    """Distinct edition keys per physical format, ignoring case and padding.

    The case-folding helper runs in the scan stage and folds each distinct
    spelling once per Arrow batch (formats are few), so the only shuffles are
    the two stages of the distinct count.
    """
    folded = editions.select(fold_trim(F.col("physical_format")).alias("format"), "key")
    return folded.groupBy("format").agg(F.count_distinct("key").alias("edition_count"))


def language_breakdown(editions: DataFrame) -> DataFrame:
    """Distinct edition keys per language key; no language gives a NULL group."""
    langs = distinct_present(F.transform("languages", lambda l: l["key"]))
    rows = editions.select("key", F.explode_outer(F.when(F.size(langs) > 0, langs)).alias("language"))
    return rows.groupBy("language").agg(F.count_distinct("key").alias("edition_count"))


def top_subjects(editions: DataFrame, k: int = 20) -> DataFrame:
    """The k subject headings listed by the most distinct edition keys."""
    pairs = editions.select("key", F.explode(distinct_present("subjects")).alias("subject")).distinct()
    counts = pairs.groupBy("subject").agg(F.count(F.lit(1)).alias("subject_count"))
    return top_k(counts, [F.desc("subject_count"), F.asc("subject")], k)


def build_works_table(editions: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """One record per work, gathered from its valid editions.

    The title is the one on most edition keys; authors and genres are listed once each.
    Every part is counted from distinct values first, so a work with very many
    editions reaches the last aggregation as few rows.
    """
    work = F.try_element_at(F.col("works"), F.lit(1))["key"]
    rows = editions.select("key", *ANALYSIS_FIELDS[:-1], F.col("created.value").alias("created"), work.alias("work"))
    rows = valid_records(rows, rules).where(F.col("work").isNotNull())
    titles = rows.select("work", "title", "key").distinct().groupBy("work", "title").agg(F.count(F.lit(1)).alias("n"))
    best = titles.groupBy("work").agg(F.min(F.struct(-F.col("n"), "title"))["title"].alias("title"))
    spans = rows.groupBy("work").agg(
        F.count_distinct("key").alias("edition_count"),
        F.min(publish_year("publish_date")).alias("first_publish_year"),
        F.max(publish_year("publish_date")).alias("last_publish_year"),
    )

    def marked(kind, values):
        return F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    listed = F.concat(marked("author", distinct_present(F.transform("authors", lambda a: a["key"]))), marked("genre", distinct_present("genres")))
    values = rows.select("work", F.explode(listed).alias("v")).select("work", "v.*").distinct()
    lists = values.groupBy("work").agg(
        *[F.array_sort(F.collect_list(F.when(F.col("kind") == k, F.col("value")))).alias(f"{k}s") for k in ("author", "genre")]
    )
    none = F.array().cast("array<string>")
    return spans.join(best, "work").join(lists, "work", "left").select(
        "work", "title", F.coalesce("authors", none).alias("authors"), F.coalesce("genres", none).alias("genres"),
        "edition_count", "first_publish_year", "last_publish_year",
    )


def profile_fields(df: DataFrame) -> DataFrame:
    """Per column: NULL, empty and filled rows, and the exact number of distinct values.

    Values are told apart by a 256-bit digest of their JSON text. Equal ones are counted
    together before the shuffle, which moves digests instead of values.
    """

    def described(field):
        c, kind = F.col(f"`{field.name}`"), field.dataType.typeName()
        empty = c == "" if kind == "string" else F.size(c) == 0 if kind in ("array", "map") else F.lit(False)
        state = F.when(c.isNull(), "null").when(empty, "empty").otherwise("filled")
        text = F.to_json(F.struct(c.alias("v")), {"ignoreNullFields": "false"})
        digest = F.when(c.isNotNull(), F.unhex(F.sha2(text, 256)))
        return F.struct(F.lit(field.name).alias("field"), state.alias("state"), digest.alias("digest"))

    values = df.select(F.explode(F.array(*[described(f) for f in df.schema])).alias("v")).select("v.*")
    counted = values.groupBy("field", "state", "digest").agg(F.count(F.lit(1)).alias("n"))

    def rows_that_are(state):
        return F.coalesce(F.sum(F.when(F.col("state") == state, F.col("n"))), F.lit(0)).alias(f"{state}_rows")

    return counted.groupBy("field").agg(*map(rows_that_are, ("null", "empty", "filled")), F.count("digest").alias("distinct_values"))


def catalog_totals(editions: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Distinct valid editions by publication year, language and format, with all subtotals.

    The columns ``by_...`` tell which of the three a row goes by; the others are NULL in it. An edition
    in several languages counts once in every total over languages, which is why totals
    are counted from edition keys and not added up. A language of no edition is a value too.
    """
    rows = editions.select(
        "key", *ANALYSIS_FIELDS[:-1], F.col("created.value").alias("created"), "languages", fold_trim(F.col("physical_format")).alias("format")
    )
    languages = distinct_present(F.transform("languages", lambda l: l["key"]))
    rows = valid_records(rows, rules).select(
        "key", publish_year("publish_date").alias("publish_year"), F.explode_outer(F.when(F.size(languages) > 0, languages)).alias("language"), "format"
    )
    parts = [F.col(c) for c in ("publish_year", "language", "format")]
    levels = [[c for i, c in enumerate(parts) if level >> i & 1] for level in range(8)]
    by = [(F.grouping(c) == 0).alias(f"by_{name}") for c, name in zip(parts, ("year", "language", "format"))]
    totals = rows.distinct().groupingSets(levels, *parts).agg(*by, F.count_distinct("key").alias("edition_count"))
    return totals.where("edition_count > 0").select("by_year", "by_language", "by_format", "publish_year", "language", "format", "edition_count")
