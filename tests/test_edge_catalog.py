"""Golden answers on a small made-up catalog that trips every cleaning rule."""

import pytest

from folio.operators import quality as Q
from folio.operators import reports as R
from folio.operators.cleaning import clean_catalog
from tests.edge_catalog import edge_editions


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    return edge_editions(spark, tmp_path_factory.mktemp("edge")).cache()


@pytest.fixture(scope="module")
def books(raw):
    return clean_catalog(raw).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def authors_of(arr):
    return [a["key"] for a in arr]


def test_funnel_counts(raw):
    got = [(r.step, r.rows_left, r.removed) for r in Q.cleaning_funnel(raw).orderBy("step_no").collect()]
    assert got == [
        ("load", 23, 0), ("dedup", 22, 1), ("required_fields", 17, 5), ("genres", 16, 1),
        ("publish_year", 12, 4), ("pages", 11, 1), ("title", 10, 1), ("created_year", 7, 3),
    ]


def test_quality_report(raw):
    got = dict(rows(Q.quality_report(raw)))
    assert got == {
        "raw_rows": 23, "distinct_rows": 22, "min_publish_year": 1951, "min_pages": 21,
        "null_pages": 0, "null_titles": 0, "empty_titles": 0, "clean_rows": 7,
    }


def test_bridge_and_longest(books):
    assert R.explode_genres(books).count() == 11
    assert sorted(rows(R.longest_books(books))) == [("Atlas", 900), ("Birch", 900)]


def test_top_genres_breaks_ties_by_name(books):
    assert rows(R.top_genres(books)) == [
        ("Fiction", 4), ("History", 3), ("Drama", 1), ("Fiction.", 1), ("Poetry", 1)
    ]


def test_repeated_titles_keep_every_record(books):
    got = sorted((authors_of(r.authors), r.title) for r in R.repeated_titles(books).collect())
    assert got == [(["A1", "A2"], "Atlas"), (["A2", "A1"], "Atlas")]


def test_coded_question_reports(books):
    assert rows(R.records_per_publish_year(books)) == [(1951, 1), (1965, 3), (1970, 1), (1984, 1), (9999, 1)]
    assert rows(R.author_lists_per_created_month(books)) == [(1950, 1, 1), (2008, 4, 3), (2009, 12, 1), (2021, 12, 1)]
    assert rows(R.books_per_created_month(books)) == [(1950, 1, 1), (2008, 4, 4), (2009, 12, 1), (2021, 12, 1)]


def test_stated_question_reports(books):
    assert rows(R.top_authors(books)) == [("A1", 4), ("A2", 3), ("A3", 1), ("A4", 1), ("A5", 1)]
    assert rows(R.authors_per_publish_year(books)) == [(1951, 1), (1965, 2), (1970, 1), (9999, 3)]
    assert rows(R.monthly_publication_activity(books)) == [
        (1951, 3, 1, 1), (1965, None, 2, 1), (1965, 3, 2, 2), (1970, 9, 1, 1)
    ]


def test_properties(books, raw):
    n = books.count()
    assert sum(r.record_count for r in R.records_per_publish_year(books).collect()) == n
    assert sum(r.book_count for r in R.books_per_created_month(books).collect()) == n
    lists = {(r[0], r[1]): r[2] for r in rows(R.author_lists_per_created_month(books))}
    for y, m, c in rows(R.books_per_created_month(books)):
        assert lists[(y, m)] <= c


def test_cleaning_ignores_repeats_and_partitioning(raw, books):
    doubled = clean_catalog(raw.unionByName(raw).repartition(5))
    assert sorted(map(repr, rows(doubled))) == sorted(map(repr, rows(books)))
