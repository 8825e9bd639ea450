"""Cleaning the raw edition records into the curated catalog.

The rules run in a fixed order: project the seven analysis fields, drop repeated
tuples, require the report fields, require a genre list, keep publication years
after a threshold, keep page counts above a threshold, drop empty titles, derive
creation dates and keep a creation-year range. :class:`CleaningRules` holds the
thresholds and yields the ordered predicates, so the cleaning job, the funnel and
the quality report cannot drift apart.

Every rule is a deterministic row predicate over the seven projected fields, so
Catalyst pushes the filters below the de-duplication shuffle and into the scan;
the only shuffle in :func:`clean_catalog` is the one that removes repeats, and
map-side partial aggregation collapses hot repeated tuples before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.dates import created_date, created_timestamp, publish_year, standalone_year

# The seven analysis fields, in curated column order.
ANALYSIS_FIELDS = [
    "authors",
    "genres",
    "number_of_pages",
    "publish_date",
    "publishers",
    "title",
    "created",
]
# Fields a record needs for the reports (genres is checked by its own rule).
REQUIRED_FIELDS = ["authors", "number_of_pages", "publish_date", "title", "created"]
DERIVED_FIELDS = [
    "publish_year",
    "created_ts",
    "created_date",
    "created_month",
    "created_year",
]
CURATED_FIELDS = ANALYSIS_FIELDS + DERIVED_FIELDS


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds of the cleaning rules (defaults are the catalog's own)."""

    publish_after: int = 1950
    pages_above: int = 20
    created_years: tuple[int, int] = (1950, 2021)
    require_genres: bool = True

    def steps(self) -> list[tuple[str, Column]]:
        """Ordered (name, keep-predicate) pairs applied after de-duplication.

        The predicates read the seven projected fields only (derived values are
        computed inline), so they can be evaluated on any projected frame.
        """
        lo, hi = self.created_years
        year = publish_year(F.col("publish_date"))
        cyear = F.year(created_date(F.col("created")))
        steps = [
            ("required_fields", _all_present(REQUIRED_FIELDS)),
            ("genres", F.col("genres").isNotNull() if self.require_genres else F.lit(True)),
            ("publish_year", F.coalesce(year > F.lit(self.publish_after), F.lit(False))),
            ("pages", F.coalesce(F.col("number_of_pages") > F.lit(self.pages_above), F.lit(False))),
            ("title", F.coalesce(F.col("title") != F.lit(""), F.lit(False))),
            ("created_year", F.coalesce(cyear.between(lo, hi), F.lit(False))),
        ]
        return steps


def _all_present(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def select_fields(editions: DataFrame) -> DataFrame:
    """The seven analysis fields; ``created`` is flattened to its text value.

    The edition key and every other field are dropped, so two records that differ
    only in a dropped field become equal tuples.
    """
    return editions.select(
        "authors",
        "genres",
        "number_of_pages",
        "publish_date",
        "publishers",
        "title",
        F.col("created.value").alias("created"),
    )


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per distinct tuple (NULLs equal, arrays compared whole and in order)."""
    return records.distinct()


def require_fields(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows where every listed field is non-NULL (empty arrays/strings count)."""
    return records.where(_all_present(columns or REQUIRED_FIELDS))


def require_genres(records: DataFrame) -> DataFrame:
    """Keep rows with a genre list; an empty list is kept."""
    return records.where(F.col("genres").isNotNull())


def with_publish_year(records: DataFrame) -> DataFrame:
    return records.withColumn("publish_year", publish_year(F.col("publish_date")))


def filter_publish_year(records: DataFrame, after: int = 1950) -> DataFrame:
    """Keep rows whose parsed publication year is strictly after ``after``."""
    return records.where(publish_year(F.col("publish_date")) > F.lit(after))


def filter_pages(records: DataFrame, above: int = 20) -> DataFrame:
    """Keep rows with a non-NULL page count strictly above ``above``."""
    return records.where(F.col("number_of_pages") > F.lit(above))


def filter_title(records: DataFrame) -> DataFrame:
    """Drop NULL and empty titles; white-space titles stay (nothing is trimmed)."""
    return records.where(F.col("title") != F.lit(""))


def with_created_parts(records: DataFrame, created: str = "created") -> DataFrame:
    """Add created_ts, created_date, created_month and created_year.

    The date is parsed from the text, not from the timestamp, so a zone offset can
    put the two on different days.
    """
    d = created_date(F.col(created))
    return records.withColumns(
        {
            "created_ts": created_timestamp(F.col(created)),
            "created_date": d,
            "created_month": F.month(d),
            "created_year": F.year(d),
        }
    )


def filter_created_year(records: DataFrame, lo: int = 1950, hi: int = 2021) -> DataFrame:
    """Keep rows created between ``lo`` and ``hi``, both included."""
    return records.where(F.col("created_year").between(lo, hi))


def valid_records(records: DataFrame, rules: CleaningRules = CleaningRules(), skip: str | None = None) -> DataFrame:
    """Rows whose analysis fields meet every rule, but for the one named by ``skip``."""
    for name, keep in rules.steps():
        if name != skip:
            records = records.where(keep)
    return records


def clean_catalog(editions: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Raw edition records to the curated catalog (the 12 curated columns)."""
    records = valid_records(dedup_records(select_fields(editions)), rules)
    records = with_publish_year(records)
    records = with_created_parts(records)
    return records.select(*CURATED_FIELDS)


def recover_unread_years(editions: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Records that the catalog loses only because their publication date does not end in a year.

    The year is the first run of exactly four digits in the date. No row is in the
    curated catalog, so the two tables can be put end to end.
    """
    year = standalone_year(F.col("publish_date"))
    records = valid_records(dedup_records(select_fields(editions)), rules, skip="publish_year")
    unread = records.where(~F.substring("publish_date", -4, 4).rlike("^[0-9]{4}$") & (year > rules.publish_after))
    return with_created_parts(unread.withColumn("publish_year", year)).select(*CURATED_FIELDS)
