"""Data-quality checks on the raw and curated catalog.

The checks the cleaning job prints are gathered into tables computed in as few
passes as possible: the funnel and the quality report both aggregate the raw
records once by their seven-field tuple (the same shuffle de-duplication needs)
and then evaluate every rule as a conditional count over those tuples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.dates import created_date, created_timestamp, publish_year
from folio.operators.cleaning import ANALYSIS_FIELDS, CleaningRules, select_fields


def count_rows(editions: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """One row: raw_rows (repeats included) and clean_rows, from one pass.

    Raw rows are the sum of tuple multiplicities and clean rows the tuples that
    pass every rule, both read off the single de-duplication aggregate.
    """
    tuples = _tuples_with_multiplicity(editions)
    passed = _step_flags(rules)[-1][1]
    return tuples.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count_if(passed).alias("clean_rows"),
    )


def column_bounds(curated: DataFrame) -> DataFrame:
    """Global minimum and maximum of publication year, pages and creation date."""
    return curated.agg(
        F.min("publish_year").alias("min_publish_year"),
        F.max("publish_year").alias("max_publish_year"),
        F.min("number_of_pages").alias("min_pages"),
        F.max("number_of_pages").alias("max_pages"),
        F.min("created_date").alias("min_created_date"),
        F.max("created_date").alias("max_created_date"),
    )


def count_violations(editions: DataFrame) -> DataFrame:
    """Raw rows breaking the page and title rules, counted in one pass."""
    pages = F.col("number_of_pages")
    title = F.col("title")
    return editions.agg(
        F.count_if(pages.isNull()).alias("null_pages"),
        F.count_if(pages <= 20).alias("low_pages"),
        F.count_if(title.isNull()).alias("null_titles"),
        F.count_if(title == "").alias("empty_titles"),
        F.count_if(title.rlike(r"(?U)^\s+$")).alias("blank_titles"),
        F.count_if(F.col("genres").isNull()).alias("null_genres"),
    )


def _tuples_with_multiplicity(editions: DataFrame) -> DataFrame:
    """Distinct seven-field tuples with how many raw rows each stands for."""
    return select_fields(editions).groupBy(*ANALYSIS_FIELDS).agg(F.count(F.lit(1)).alias("_n"))


def _step_flags(rules: CleaningRules):
    """Cumulative keep-flags: flag i is true when steps 1..i all pass."""
    flags = []
    acc = F.lit(True)
    for name, keep in rules.steps():
        acc = acc & keep
        flags.append((name, acc))
    return flags


def cleaning_funnel(editions: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Rows left and removed after each cleaning step, in rule order."""
    tuples = _tuples_with_multiplicity(editions)
    flags = _step_flags(rules)
    aggs = [F.sum("_n").alias("s0"), F.count(F.lit(1)).alias("s1")]
    aggs += [F.count_if(flag).alias(f"s{i + 2}") for i, (_, flag) in enumerate(flags)]
    totals = tuples.agg(*aggs)
    names = ["load", "dedup"] + [name for name, _ in flags]
    stack = ", ".join(f"{i}, '{n}', coalesce(cast(s{i} as bigint), 0L)" for i, n in enumerate(names))
    rows = totals.selectExpr(f"stack({len(names)}, {stack}) as (step_no, step, rows_left)")
    # The funnel has a fixed number of steps, so this window sees a handful of rows.
    w = Window.orderBy("step_no")
    prev = F.lag("rows_left").over(w)
    return rows.select(
        F.col("step_no").cast("int"),
        "step",
        "rows_left",
        F.coalesce(prev - F.col("rows_left"), F.lit(0)).cast("bigint").alias("removed"),
    )


def quality_report(editions: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """The printed cleaning checks as (metric, value) rows, from one pass.

    Each check is taken at its own stage of the rule order: minimum year after
    the publication-year step, minimum pages and NULL pages after the pages step,
    NULL and empty titles after the title step.
    """
    tuples = _tuples_with_multiplicity(editions)
    flags = dict(_step_flags(rules))
    year = publish_year(F.col("publish_date"))
    after_year = flags["publish_year"]
    after_pages = flags["pages"]
    after_title = flags["title"]
    totals = tuples.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min(F.when(after_year, year)).alias("min_publish_year"),
        F.min(F.when(after_pages, F.col("number_of_pages"))).alias("min_pages"),
        F.count_if(after_pages & F.col("number_of_pages").isNull()).alias("null_pages"),
        F.count_if(after_title & F.col("title").isNull()).alias("null_titles"),
        F.count_if(after_title & (F.col("title") == "")).alias("empty_titles"),
        F.count_if(flags["created_year"]).alias("clean_rows"),
    )
    metrics = [
        "raw_rows",
        "distinct_rows",
        "min_publish_year",
        "min_pages",
        "null_pages",
        "null_titles",
        "empty_titles",
        "clean_rows",
    ]
    stack = ", ".join(f"'{m}', cast({m} as bigint)" for m in metrics)
    return totals.selectExpr(f"stack({len(metrics)}, {stack}) as (metric, value)")


def publish_date_patterns(editions: DataFrame) -> DataFrame:
    """Shapes of free-text publish dates and how many give a year.

    ASCII digits become '9', every other letter or digit becomes 'a'; spaces and
    punctuation stay.
    """
    pd_ = F.col("publish_date")
    letters = F.regexp_replace(pd_, r"[\p{L}\p{Nd}&&[^0-9]]", "a")
    pattern = F.regexp_replace(letters, "[0-9]", "9")
    return (
        editions.select(pattern.alias("pattern"), publish_year(pd_).alias("y"))
        .groupBy("pattern")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count("y").alias("year_rows"))
    )


def created_value_patterns(editions: DataFrame, years: tuple[int, int] = (1950, 2021)) -> DataFrame:
    """Raw rows per creation-time status (first applying status wins)."""
    lo, hi = years
    value = F.col("created.value")
    d = created_date(value)
    y = F.year(d)
    status = (
        F.when(F.col("created").isNull(), "missing_struct")
        .when(value.isNull(), "missing_value")
        .when(d.isNull(), "no_date")
        .when(~y.between(lo, hi), "out_of_range")
        .when(created_timestamp(value).isNull(), "no_timestamp")
        .otherwise("ok")
    )
    return editions.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("row_count"))
