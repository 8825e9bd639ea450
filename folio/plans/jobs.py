"""End-to-end jobs: curate the raw dump into a stored table, publish every report
from the stored table, ingest staged dump lines, and merge the edit feed.

Every job writes with full overwrite to paths it is given, so a rerun, or a
restart after a failure part-way through, leaves the same tables and no extra
rows. No job overwrites a path it reads from.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import reports as R
from folio.operators.changes import change_reason, dedup_change_feed, upsert_edition_changes, validate_change_feed
from folio.operators.cleaning import ANALYSIS_FIELDS, CURATED_FIELDS, CleaningRules, clean_catalog
from folio.sources.json_lines import parse_dump_lines
from folio.sources.snapshots import read_if_stored, scan_snapshot, verify_snapshot, write_observed, write_snapshot

BOOKS_VIEW = "books"
BOOK_GENRES_VIEW = "book_genres"


def curate(
    spark: SparkSession,
    editions: DataFrame,
    curated_path: str,
    rules: CleaningRules = CleaningRules(),
    format: str = "parquet",
    num_files: int | None = None,
) -> DataFrame:
    """Clean raw edition records, store the curated table, verify the write.

    Raises if the stored rows differ from the rows written. Returns the stored
    table read back.
    """
    curated = clean_catalog(editions, rules)
    written = write_observed(curated, curated_path, format, num_files)
    check = verify_snapshot(spark, curated, curated_path, format, written).first()
    if not check["matches"]:
        raise RuntimeError(
            f"stored table at {curated_path} holds {check['stored_rows']} rows, "
            f"expected {check['expected_rows']} with the same content"
        )
    return scan_snapshot(spark, curated_path, format)


def register_views(books: DataFrame) -> None:
    """Expose the curated catalog as ``books`` and its genre bridge as ``book_genres``."""
    books.createOrReplaceTempView(BOOKS_VIEW)
    R.explode_genres(books).createOrReplaceTempView(BOOK_GENRES_VIEW)


def catalog_view_counts(spark: SparkSession, books: DataFrame) -> DataFrame:
    """Register the views and count each through SQL."""
    register_views(books)
    return spark.sql(
        f"SELECT '{BOOKS_VIEW}' AS view_name, count(*) AS row_count FROM {BOOKS_VIEW} "
        f"UNION ALL SELECT '{BOOK_GENRES_VIEW}', count(*) FROM {BOOK_GENRES_VIEW}"
    )


# The question reports, by name, each from the curated catalog.
REPORTS = {
    "longest_books": R.longest_books,
    "top_genres": R.top_genres,
    "repeated_titles": R.repeated_titles,
    "records_per_publish_year": R.records_per_publish_year,
    "author_lists_per_created_month": R.author_lists_per_created_month,
    "books_per_created_month": R.books_per_created_month,
    "top_authors": R.top_authors,
    "authors_per_publish_year": R.authors_per_publish_year,
    "monthly_publication_activity": R.monthly_publication_activity,
}


def publish(
    spark: SparkSession, books: DataFrame, out_dir: str, format: str = "parquet", parallel: int = 4
) -> DataFrame:
    """Run every report on ``books`` and store each as its own table.

    Each report is written with full overwrite to ``out_dir/<report>``; the
    writes are submitted from a few threads so the cluster runs several small
    report jobs at once. Returns (report, row_count) with the row count each
    write observed.
    """

    def run(item):
        name, report = item
        written = write_observed(report(books), f"{out_dir.rstrip('/')}/{name}", format)
        return name, int(written["rows"])

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(run, REPORTS.items()))
    return spark.createDataFrame(rows, "report string, row_count bigint")


def refresh_catalog(
    spark: SparkSession, editions: DataFrame, lines: DataFrame, curated_path: str, quarantine_path: str,
    rules: CleaningRules = CleaningRules(), format: str = "parquet",
) -> DataFrame:
    """Fold newly staged dump lines into the curated catalog, stored and verified like :func:`curate`.

    The catalog is built from all records together, so files may arrive in any order or twice.
    """
    good, bad = parse_dump_lines(lines)
    write_snapshot(bad, quarantine_path, format)
    records = editions.select(*ANALYSIS_FIELDS).unionByName(good.select(*ANALYSIS_FIELDS))
    return curate(spark, records, curated_path, rules, format)


def store(spark: SparkSession, table: DataFrame, path: str, format: str = "parquet") -> DataFrame:
    """Store a table in full and return it as stored."""
    write_snapshot(table, path, format)
    return scan_snapshot(spark, path, format)


@dataclass(frozen=True)
class IngestPaths:
    raw: str
    quarantine: str


def ingest_dump(spark: SparkSession, lines: DataFrame, paths: IngestPaths, format: str = "parquet") -> DataFrame:
    """Parse staged dump lines; store good records as the raw table and bad
    lines in quarantine, both as full overwrites. Returns the stored raw table."""
    good, bad = parse_dump_lines(lines)
    write_snapshot(bad, paths.quarantine, format)
    write_snapshot(good, paths.raw, format)
    return scan_snapshot(spark, paths.raw, format)


def validate_changes(spark: SparkSession, changes: DataFrame, quarantine_path: str, format: str = "parquet") -> DataFrame:
    """Validate every distinct change; store the failures with their reason."""
    checked = dedup_change_feed(changes).withColumn("reason", change_reason())
    failed = checked.where(F.col("reason").isNotNull()).select("change_id", F.lit(False).alias("valid"), "reason", *[c for c in changes.columns if c != "change_id"])
    write_snapshot(failed, quarantine_path, format)
    return validate_change_feed(changes)


def merge_changes(
    spark: SparkSession, editions: DataFrame, changes: DataFrame, merged_path: str, format: str = "parquet",
    carry: list[str] | None = None,
) -> DataFrame:
    """Merge the edit feed into the newest edition records and store the result.

    The merge is a function of the editions and the whole feed, so applying
    the same feed again, or restarting after a failure, writes the same table.
    """
    merged = upsert_edition_changes(editions, changes, carry)
    write_snapshot(merged, merged_path, format)
    return scan_snapshot(spark, merged_path, format)


def curate_merged(
    spark: SparkSession, editions: DataFrame, changes: DataFrame, merged_path: str,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Keep the curated catalog current: merge the feed, then clean the result.

    Records keep their creation time from the edition dump; keys that exist only
    in the feed count as created by their first change.
    """
    merged = merge_changes(spark, editions, changes, merged_path, carry=["created"])
    return clean_catalog(merged, rules)


def store_by_year(books: DataFrame, catalog_path: str) -> None:
    """Store the curated catalog with a folder for each publication year; replaces the years that
    ``books`` has and leaves the files of all others as they are."""
    writer = books.hint("rebalance", "publish_year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("publish_year").parquet(catalog_path)


def refresh_changed_years(
    spark: SparkSession, catalog_path: str, lines: DataFrame, staged_path: str, quarantine_path: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Fold newly staged dump lines into a catalog stored by year, rewriting only years that gain records.

    Returns for each year its records, how many are new, and whether it was rewritten. Years are put
    together under ``staged_path`` before any of them is replaced. If the job stops while it replaces them, the
    next run does so again from there first, so no record is lost.
    """
    pending = read_if_stored(spark, f"{staged_path}/pending")
    if pending is not None and pending.count():
        store_by_year(spark.read.parquet(f"{staged_path}/years"), catalog_path)
    good, bad = parse_dump_lines(lines)
    write_snapshot(bad, quarantine_path)
    fresh = clean_catalog(good, rules).persist()
    stored = spark.read.schema(fresh.schema).parquet(catalog_path).select(*CURATED_FIELDS)
    touched = [r.publish_year for r in fresh.select("publish_year").distinct().collect()]  # a row for each year
    added = fresh.subtract(stored.where(F.col("publish_year").isin(touched))).persist()
    counts = {r.publish_year: r["count"] for r in added.groupBy("publish_year").count().collect()}
    if counts:
        write_snapshot(stored.where(F.col("publish_year").isin(list(counts))).unionByName(added), f"{staged_path}/years")
        replaced = spark.createDataFrame([(True,)], "pending boolean").coalesce(1)
        write_snapshot(replaced, f"{staged_path}/pending")
        store_by_year(spark.read.parquet(f"{staged_path}/years"), catalog_path)
        write_snapshot(replaced.limit(0), f"{staged_path}/pending")
    added.unpersist()
    fresh.unpersist()
    report = spark.read.schema(fresh.schema).parquet(catalog_path).groupBy("publish_year").agg(F.count("*").alias("book_count"))
    gained = spark.createDataFrame(list(counts.items()), "publish_year int, added_count long")
    return report.join(gained, "publish_year", "left").select(
        "publish_year", "book_count", F.coalesce("added_count", F.lit(0)).alias("added_count"), F.col("added_count").isNotNull().alias("rewritten")
    )
