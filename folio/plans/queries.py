"""Ready-made catalog queries.

Each function takes a SparkSession and the folder holding the staged tables
(``editions``, ``authors``, ``edition_changes``, ``dump_lines``,
``shelf_lines``; one Parquet dataset each) and returns a DataFrame. Queries
that store tables write them under the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a new folder per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import approx as A
from folio.operators import authors as AU
from folio.operators import changes as CH
from folio.operators import cleaning as CL
from folio.operators import drift as DR
from folio.operators import editions as ED
from folio.operators import genres as GE
from folio.operators import graph as G
from folio.operators import learning as L
from folio.operators import linkage as LI
from folio.operators import quality as Q
from folio.operators import relational as REL
from folio.operators import reports as R
from folio.operators import shelves as SH
from folio.operators import search as SE
from folio.operators import similarity as SIM
from folio.plans import jobs
from folio.plans.catalog import curated_catalog
from folio.session import fresh_path
from folio.sources import json_lines as JL
from folio.sources import snapshots as SN
from folio.sources.delimited import load_shelf_map
from folio.sources.tables import AUTHORS, DUMP_LINES, EDITION_CHANGES, EDITIONS, SHELF_LINES, read_table

# ---------------------------------------------------------------- raw editions


def editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged raw edition records."""
    return read_table(spark, data_dir, EDITIONS)


def select_fields(spark, data_dir):
    """Raw editions projected to the seven analysis fields (created flattened), repeats kept."""
    return CL.select_fields(editions(spark, data_dir))


def dedup_editions(spark, data_dir):
    """Distinct seven-field tuples of the raw editions."""
    return CL.dedup_records(CL.select_fields(editions(spark, data_dir)))


def require_fields(spark, data_dir):
    """Projected editions with authors, pages, publish date, title and created all present."""
    return CL.require_fields(CL.select_fields(editions(spark, data_dir)))


def require_genres(spark, data_dir):
    """Projected editions with a genre list (empty lists kept)."""
    return CL.require_genres(CL.select_fields(editions(spark, data_dir)))


def parse_publish_year(spark, data_dir):
    """Publication year of every edition by the last-four-characters rule."""
    e = editions(spark, data_dir)
    return CL.with_publish_year(e.select("key", "publish_date"))


def filter_publish_year(spark, data_dir, after: int = 1950):
    """Editions published strictly after ``after`` with their parsed year."""
    e = editions(spark, data_dir).select("key", "publish_date")
    return CL.with_publish_year(CL.filter_publish_year(e, after))


def filter_pages(spark, data_dir, above: int = 20):
    """Editions with more than ``above`` pages."""
    return CL.filter_pages(editions(spark, data_dir).select("key", "number_of_pages"), above)


def filter_title(spark, data_dir):
    """Editions whose title is present and not empty (blank titles kept)."""
    return CL.filter_title(editions(spark, data_dir).select("key", "title"))


def parse_created(spark, data_dir):
    """Creation timestamp, date, month and year of every edition, NULL for unreadable text."""
    e = editions(spark, data_dir).select("key", F.col("created.value").alias("created"))
    return CL.with_created_parts(e)


def filter_created_year(spark, data_dir, lo: int = 1950, hi: int = 2021):
    """Editions created between ``lo`` and ``hi`` inclusive, with their creation year."""
    return CL.filter_created_year(parse_created(spark, data_dir), lo, hi).select("key", "created_year")


def count_violations(spark, data_dir):
    """Raw counts of NULL/low pages, NULL/empty/blank titles and NULL genres."""
    return Q.count_violations(editions(spark, data_dir))


def rows_at_max(spark, data_dir):
    """Raw editions tied for the largest page count."""
    e = editions(spark, data_dir).select("key", "title", "number_of_pages")
    return REL.rows_at_max(e, "number_of_pages")


def preview_editions(spark, data_dir, n: int = 20):
    """First ``n`` editions by key (key, title)."""
    return REL.preview(editions(spark, data_dir).select("key", "title"), n, [F.asc("key")])


def near_duplicate_groups(spark, data_dir):
    """Groups of raw editions that are the same record under different keys."""
    return ED.near_duplicate_groups(editions(spark, data_dir))


def publish_date_patterns(spark, data_dir):
    """Shapes of publish-date text with how many yield a year."""
    return Q.publish_date_patterns(editions(spark, data_dir))


def created_value_patterns(spark, data_dir):
    """Raw editions per creation-time status (missing, unreadable, out of range, ok)."""
    return Q.created_value_patterns(editions(spark, data_dir))


def editions_per_work(spark, data_dir):
    """Distinct edition keys and title spellings per work."""
    return ED.editions_per_work(editions(spark, data_dir))


def format_breakdown(spark, data_dir):
    """Distinct edition keys per physical format, case and padding ignored."""
    return ED.format_breakdown(editions(spark, data_dir))


def language_breakdown(spark, data_dir):
    """Distinct edition keys per language key."""
    return ED.language_breakdown(editions(spark, data_dir))


def top_subjects(spark, data_dir, k: int = 20):
    """The ``k`` subject headings on the most distinct editions."""
    return ED.top_subjects(editions(spark, data_dir), k)


def cleaning_funnel(spark, data_dir):
    """Rows left and removed after each cleaning step."""
    return Q.cleaning_funnel(editions(spark, data_dir))


def quality_report(spark, data_dir):
    """The cleaning checks as (metric, value) rows."""
    return Q.quality_report(editions(spark, data_dir))


def count_rows(spark, data_dir):
    """Raw and clean row counts."""
    return Q.count_rows(editions(spark, data_dir))


# ----------------------------------------------------------------- authors


def authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged author records (every revision)."""
    return read_table(spark, data_dir, AUTHORS)


def latest_author_records(spark, data_dir):
    """Newest revision of every author record."""
    return AU.latest_author_records(authors(spark, data_dir))


def author_birth_years(spark, data_dir):
    """Birth year parsed from each author's free-text birth date."""
    return AU.author_birth_years(authors(spark, data_dir))


def shared_author_names(spark, data_dir):
    """Normalised author names held by several author keys."""
    return AU.shared_author_names(authors(spark, data_dir))


def dangling_author_refs(spark, data_dir):
    """Author keys cited by editions but missing from the author table."""
    return AU.dangling_author_refs(editions(spark, data_dir), authors(spark, data_dir))


def editions_with_known_authors(spark, data_dir):
    """Editions (key, title) citing at least one known author."""
    return AU.editions_with_known_authors(editions(spark, data_dir), authors(spark, data_dir))


def author_book_counts(spark, data_dir):
    """Curated records per author key with the author's current name."""
    latest = AU.latest_author_records(authors(spark, data_dir), ["key", "name", "revision"])
    return R.author_book_counts(curated_catalog(spark, data_dir), latest)


# ----------------------------------------------------------- curated reports


def explode_genres(spark, data_dir):
    """The genre bridge: one (genre, title) row per genre element of each curated record."""
    return R.explode_genres(curated_catalog(spark, data_dir))


def longest_books(spark, data_dir):
    """Curated records tied for the most pages."""
    return R.longest_books(curated_catalog(spark, data_dir))


def top_genres(spark, data_dir):
    """The five genres on the most curated records."""
    return R.top_genres(curated_catalog(spark, data_dir))


def repeated_titles(spark, data_dir):
    """Curated records whose exact title is shared with another record."""
    return R.repeated_titles(curated_catalog(spark, data_dir))


def records_per_publish_year(spark, data_dir):
    """Curated records per publication year."""
    return R.records_per_publish_year(curated_catalog(spark, data_dir))


def author_lists_per_created_month(spark, data_dir):
    """Distinct whole author lists per creation month."""
    return R.author_lists_per_created_month(curated_catalog(spark, data_dir))


def books_per_created_month(spark, data_dir):
    """Curated records per creation month."""
    return R.books_per_created_month(curated_catalog(spark, data_dir))


def top_authors(spark, data_dir):
    """The five authors on the most curated records."""
    return R.top_authors(curated_catalog(spark, data_dir))


def authors_per_publish_year(spark, data_dir):
    """Distinct authors per publication year."""
    return R.authors_per_publish_year(curated_catalog(spark, data_dir))


def monthly_publication_activity(spark, data_dir):
    """Distinct authors and records per publication month, 1950-1970."""
    return R.monthly_publication_activity(curated_catalog(spark, data_dir))


def column_bounds(spark, data_dir):
    """Bounds of publication year, pages and creation date in the curated catalog."""
    return Q.column_bounds(curated_catalog(spark, data_dir))


def editions_per_publisher(spark, data_dir):
    """Curated records per publisher name."""
    return R.editions_per_publisher(curated_catalog(spark, data_dir))


def top_publishers(spark, data_dir, k: int = 10):
    """The ``k`` publishers with the most curated records."""
    return R.top_publishers(curated_catalog(spark, data_dir), k)


def titles_with_many_editions(spark, data_dir, above: int = 1):
    """Titles carried by more than ``above`` curated records."""
    return R.titles_with_many_editions(curated_catalog(spark, data_dir), above)


def author_lists_per_publisher(spark, data_dir):
    """Distinct whole author lists per publisher."""
    return R.author_lists_per_publisher(curated_catalog(spark, data_dir))


def publishers_per_publish_year(spark, data_dir):
    """Distinct publishers per publication year."""
    return R.publishers_per_publish_year(curated_catalog(spark, data_dir))


def pages_by_genre(spark, data_dir):
    """Page statistics per genre over the bridge rows."""
    return R.pages_by_genre(curated_catalog(spark, data_dir))


def top_authors_per_year(spark, data_dir, k: int = 3):
    """The ``k`` most productive authors of each publication year."""
    return R.top_authors_per_year(curated_catalog(spark, data_dir), k)


def catalog_growth_by_month(spark, data_dir):
    """Curated records added per creation month with a running total."""
    return R.catalog_growth_by_month(curated_catalog(spark, data_dir))


def author_publication_span(spark, data_dir):
    """First and last publication year and record count per author."""
    return R.author_publication_span(curated_catalog(spark, data_dir))


def genre_trends_by_decade(spark, data_dir):
    """Bridge rows per publication decade and genre with each genre's share."""
    return R.genre_trends_by_decade(curated_catalog(spark, data_dir))


def publisher_genre_mix(spark, data_dir):
    """Records per publisher and genre with the genre's share of the publisher's records."""
    return R.publisher_genre_mix(curated_catalog(spark, data_dir))


def genre_pair_counts(spark, data_dir):
    """Curated records per unordered pair of genres."""
    return R.genre_pair_counts(curated_catalog(spark, data_dir))


def coauthor_pairs(spark, data_dir):
    """Curated records per unordered pair of authors."""
    return R.coauthor_pairs(curated_catalog(spark, data_dir))


def shelf_map(spark, data_dir):
    """The staged genre-to-shelf lines as (genre_label, shelf_name, shelf_code)."""
    return load_shelf_map(read_table(spark, data_dir, SHELF_LINES))


def books_per_shelf(spark, data_dir):
    """Curated records per library shelf through the staged genre-to-shelf map."""
    return SH.books_per_shelf(curated_catalog(spark, data_dir), shelf_map(spark, data_dir))


def catalog_sql_views(spark, data_dir):
    """Register the ``books`` and ``book_genres`` views and count each through SQL."""
    return jobs.catalog_view_counts(spark, curated_catalog(spark, data_dir))


# ---------------------------------------------------------- approximate views


def approx_authors_per_year(spark, data_dir):
    """Sketch estimate of distinct authors per publication year."""
    return A.approx_authors_per_year(curated_catalog(spark, data_dir))


def approx_page_quantiles(spark, data_dir):
    """Approximate page-count quantiles of the curated catalog."""
    return A.approx_page_quantiles(curated_catalog(spark, data_dir))


def approx_top_genres(spark, data_dir):
    """Genres holding at least 4.5% of the bridge rows, with their counts."""
    return A.approx_top_genres(curated_catalog(spark, data_dir))


def sample_catalog(spark, data_dir, fraction: float = 0.01, seed: int = 7):
    """Seeded uniform sample of curated records."""
    return A.sample_catalog(curated_catalog(spark, data_dir), fraction, seed)


# -------------------------------------------------- graphs, similarity, models


def coauthor_components(spark, data_dir):
    """Each author with the smallest author connected to it through shared records."""
    return G.coauthor_components(curated_catalog(spark, data_dir))


def coauthor_rank(spark, data_dir):
    """PageRank of authors in the weighted co-authorship graph."""
    return G.coauthor_rank(curated_catalog(spark, data_dir))


def title_near_duplicates(spark, data_dir):
    """Pairs of normalised titles with word-set similarity of at least 0.8."""
    return SIM.title_near_duplicates(curated_catalog(spark, data_dir))


def genre_classifier(spark, data_dir):
    """Suggested genre for editions without genres, learned from titles and subjects."""
    return L.genre_classifier(editions(spark, data_dir))


def page_count_imputation(spark, data_dir):
    """Estimated page counts for editions with missing or implausible counts."""
    return L.page_count_imputation(editions(spark, data_dir))


# ------------------------------------------------------------- stored tables


def curate_catalog(spark, data_dir):
    """Clean, store and verify the curated catalog; returns the stored table."""
    return jobs.curate(spark, editions(spark, data_dir), fresh_path(spark, "curated"))


def scan_snapshot(spark, data_dir):
    """Store the curated catalog and read it back with its nested types."""
    path = fresh_path(spark, "curated")
    SN.write_snapshot(curated_catalog(spark, data_dir), path)
    return SN.scan_snapshot(spark, path)


def verify_snapshot(spark, data_dir):
    """Store the curated catalog and check the stored rows against those written."""
    books = curated_catalog(spark, data_dir)
    path = fresh_path(spark, "curated")
    written = SN.write_observed(books, path)
    return SN.verify_snapshot(spark, books, path, written=written)


def write_compacted_snapshot(spark, data_dir, num_files: int = 4):
    """Store the curated catalog as ``num_files`` files; report files and rows."""
    path = fresh_path(spark, "curated")
    SN.write_snapshot(curated_catalog(spark, data_dir), path, num_files=num_files)
    files = SN.data_file_count(spark, path)
    stored = SN.scan_snapshot(spark, path).count()
    return spark.createDataFrame([(files, stored)], "data_files int, stored_rows bigint")


def publish_reports(spark, data_dir):
    """Store every question report from the stored catalog; rows per report."""
    books = jobs.curate(spark, editions(spark, data_dir), fresh_path(spark, "curated"))
    return jobs.publish(spark, books, fresh_path(spark, "reports"))


def ingest_raw_dump(spark, data_dir):
    """Parse staged dump lines into the raw table and quarantine; returns the raw table."""
    root = fresh_path(spark, "ingest")
    paths = jobs.IngestPaths(raw=f"{root}/raw", quarantine=f"{root}/quarantine")
    return jobs.ingest_dump(spark, read_table(spark, data_dir, DUMP_LINES), paths)


def discover_schema(spark, data_dir):
    """Every JSON field path of the dump with the kinds seen and lines holding it."""
    return JL.discover_schema(read_table(spark, data_dir, DUMP_LINES))


def dump_quality_by_file(spark, data_dir):
    """Line counts per staged dump file: total, blank, good, bad, repeated."""
    return JL.dump_quality_by_file(read_table(spark, data_dir, DUMP_LINES))


# ---------------------------------------------------------------- change feed


def edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged edit feed, in arrival order, redeliveries included."""
    return read_table(spark, data_dir, EDITION_CHANGES)


def dedup_change_feed(spark, data_dir):
    """One row per distinct change of the edit feed."""
    return CH.dedup_change_feed(edition_changes(spark, data_dir)).select(
        "change_id", "key", "op", "revision", "changed_at", "received_at"
    )


def change_conflicts(spark, data_dir):
    """(key, revision) pairs claimed by more than one change."""
    return CH.change_conflicts(edition_changes(spark, data_dir))


def late_changes(spark, data_dir):
    """Changes delivered more than an hour after they happened."""
    return CH.late_changes(edition_changes(spark, data_dir))


def key_change_activity(spark, data_dir):
    """Edit activity per edition key, and whether its winning change deletes it."""
    return CH.key_change_activity(edition_changes(spark, data_dir))


def validate_change_feed(spark, data_dir):
    """Validity and failure reason of every change; failures are stored in quarantine."""
    return jobs.validate_changes(spark, edition_changes(spark, data_dir), fresh_path(spark, "change-quarantine"))


def upsert_edition_changes(spark, data_dir):
    """Edit feed merged into the newest edition records; returns the stored table."""
    return jobs.merge_changes(
        spark, editions(spark, data_dir), edition_changes(spark, data_dir), fresh_path(spark, "merged")
    )


def curate_merged_catalog(spark, data_dir):
    """Curated catalog of the edition records after the edit feed is merged in."""
    return jobs.curate_merged(
        spark, editions(spark, data_dir), edition_changes(spark, data_dir), fresh_path(spark, "merged")
    )


def edition_revision_history(spark, data_dir):
    """Revisions of every edition key in the dump and the edit feed, to audit the merge."""
    return CH.edition_revision_history(editions(spark, data_dir), edition_changes(spark, data_dir))


# ---------------------------------------------------- works, people and spellings


def build_works_table(spark, data_dir):
    """One stored record per work, gathered from its curated editions."""
    return jobs.store(spark, ED.build_works_table(editions(spark, data_dir)), fresh_path(spark, "works"))


def catalog_with_author_names(spark, data_dir):
    """The curated catalog with author names in place of author keys."""
    return AU.catalog_with_author_names(curated_catalog(spark, data_dir), authors(spark, data_dir))


def unify_duplicate_authors(spark, data_dir):
    """The curated catalog with one author key per person; returns the stored table."""
    unified = AU.unify_duplicate_authors(curated_catalog(spark, data_dir), authors(spark, data_dir))
    return jobs.store(spark, unified, fresh_path(spark, "unified"))


def standardize_genres(spark, data_dir):
    """Every genre text of the catalog with its standard spelling and that genre's book count."""
    return GE.standardize_genres(curated_catalog(spark, data_dir))


def profile_editions(spark, data_dir):
    """How well every field of the raw edition records is filled."""
    return ED.profile_fields(editions(spark, data_dir))


def recover_unread_years(spark, data_dir):
    """Records lost to the catalog only because their publication date does not end in its year."""
    return CL.recover_unread_years(editions(spark, data_dir))


def lookup_by_key(
    spark, data_dir, value: str = "/books/E000000000000M", column: str = "key",
    columns: tuple[str, ...] = ("key", "title", "authors", "publish_date", "revision"),
):
    """Chosen columns of the editions whose ``column`` equals ``value``."""
    return REL.lookup_by_key(editions(spark, data_dir), column, value, list(columns))


def scan_json(spark, data_dir):
    """Every staged dump line as a record; only what cannot be read is NULL."""
    return JL.read_leniently(read_table(spark, data_dir, DUMP_LINES))


def refresh_catalog_from_dump(spark, data_dir):
    """Curated catalog of the edition records and the staged dump lines; returns the stored table."""
    root = fresh_path(spark, "refresh")
    return jobs.refresh_catalog(
        spark, editions(spark, data_dir), read_table(spark, data_dir, DUMP_LINES), f"{root}/catalog", f"{root}/quarantine"
    )


def author_names_at_creation(spark, data_dir):
    """The name that each author had on record when an edition was created."""
    return AU.author_names_at_creation(editions(spark, data_dir), authors(spark, data_dir))


def editions_before_author_birth(spark, data_dir):
    """Editions published before their author was born."""
    return AU.editions_before_author_birth(editions(spark, data_dir), authors(spark, data_dir))


def catalog_totals(spark, data_dir):
    """Editions by publication year, language and format with all subtotals."""
    return ED.catalog_totals(editions(spark, data_dir))


def publisher_output_shifts(spark, data_dir):
    """The year in which each publisher's yearly output changed most."""
    return R.publisher_output_shifts(curated_catalog(spark, data_dir))


def author_core_numbers(spark, data_dir):
    """How tightly each author is knit into the co-authorship network."""
    return G.author_core_numbers(curated_catalog(spark, data_dir))


def search_catalog(spark, data_dir, searches: tuple[str, ...] = ("silent winter garden", "anonymous lantern", "CAFÉ étoiles")):
    """The ten most relevant works for each search, from a stored index of titles and author names."""
    works = build_works_table(spark, data_dir)
    index = SE.index_works(works, latest_author_records(spark, data_dir))
    index = jobs.store(spark, index.repartition("word").sortWithinPartitions("word"), fresh_path(spark, "index"))
    return SE.search(spark, index, list(searches))


def refresh_changed_years(spark, data_dir):
    """Fold the staged dump lines into the stored catalog by rewriting only the years that gain records."""
    root = fresh_path(spark, "years")
    jobs.store_by_year(curated_catalog(spark, data_dir), f"{root}/catalog")
    return jobs.refresh_changed_years(spark, f"{root}/catalog", read_table(spark, data_dir, DUMP_LINES), f"{root}/staged", f"{root}/quarantine")


def edit_field_changes(spark, data_dir):
    """Which fields each edit really changed."""
    return CH.edit_field_changes(editions(spark, data_dir), edition_changes(spark, data_dir))


def check_dump_drift(spark, data_dir):
    """How far each staged dump file is from the editions held so far."""
    return DR.dump_drift(editions(spark, data_dir), read_table(spark, data_dir, DUMP_LINES))


def link_editions_to_works(spark, data_dir):
    """Editions that name no work with the work they most likely belong to; returns the stored table."""
    return jobs.store(spark, LI.link_editions_to_works(editions(spark, data_dir)), fresh_path(spark, "links"))
