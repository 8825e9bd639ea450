"""Plan shape: filters reach the scan, one shuffle to clean, top-k without a
full sort, and no Python UDF in the reports."""

from folio.operators import reports as R
from folio.plans.catalog import curated_catalog


def test_cleaning_pushes_filters_and_prunes(spark, sf_small):
    spark.catalog.clearCache()
    text = curated_catalog(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(authors)" in text
    assert "subtitle" not in text and "notes" not in text
    assert text.count("Exchange hashpartitioning") == 1


def test_top_k_and_no_python(spark, sf_small):
    spark.catalog.clearCache()
    books = curated_catalog(spark, sf_small)
    top = R.top_genres(books)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in top
    for report in (R.top_genres, R.top_authors, R.monthly_publication_activity, R.repeated_titles):
        sp = report(books)._jdf.queryExecution().sparkPlan().toString()
        assert "BatchEvalPython" not in sp and "ArrowEvalPython" not in sp
