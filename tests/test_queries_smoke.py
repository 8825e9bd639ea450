"""Every ready-made query runs on the smallest tables and returns its columns."""

import inspect

import pytest

from folio.plans import queries

READERS = {"editions", "authors", "edition_changes", "curated_catalog"}
NAMES = sorted(
    n for n, f in inspect.getmembers(queries, inspect.isfunction)
    if f.__module__ == queries.__name__ and n not in READERS
)

# Columns each query promises, for a few representative ones.
COLUMNS = {
    "top_genres": ["genre", "book_count"],
    "cleaning_funnel": ["step_no", "step", "rows_left", "removed"],
    "monthly_publication_activity": ["publish_year", "publish_month", "author_count", "book_count"],
    "curate_catalog": [
        "authors", "genres", "number_of_pages", "publish_date", "publishers", "title", "created",
        "publish_year", "created_ts", "created_date", "created_month", "created_year",
    ],
    "upsert_edition_changes": [
        "key", "title", "authors", "genres", "number_of_pages", "publish_date", "publishers", "revision", "source",
    ],
}


@pytest.fixture(scope="module")
def tiny():
    from tests.conftest import data_root

    return f"{data_root()}/sf0.001"


@pytest.mark.parametrize("name", NAMES)
def test_query_runs(spark, tiny, name):
    df = getattr(queries, name)(spark, tiny)
    rows = df.collect()
    assert isinstance(rows, list)
    if name in COLUMNS:
        assert df.columns == COLUMNS[name]
