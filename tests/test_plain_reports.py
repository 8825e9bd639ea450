"""Reports over the odd-rows tables (nulls, repeats, repeated keys) equal plain-Python counts,
which share no rule with the SQL statements that the reports are also compared with."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest

from folio.plans import queries
from folio.sources.tables import read_table
from tests.helpers import plain
from tests.test_brute_force import _created_date, _py_year
from tests.test_works_and_people import catalog, newest


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return {t: [r.asDict(recursive=True) for r in read_table(spark, odd_dir, t).collect()] for t in ["authors", "editions"]}


@pytest.fixture(scope="module")
def editions(tables):
    return tables["editions"]


@pytest.fixture(scope="module")
def books(editions):
    return list(catalog(editions))


@pytest.fixture
def got(spark, odd_dir):
    return lambda name: [plain(tuple(r)) for r in getattr(queries, name)(spark, odd_dir).collect()]


def present(values):
    return {v for v in values or [] if v is not None}


def keys(rows):
    return present(r and r["key"] for r in rows or [])


def gathered(pairs):
    found = defaultdict(list)
    for group, value in pairs:
        found[group].append(value)
    return found


def as_rows(counts):
    return Counter((*(k if isinstance(k, tuple) else (k,)), n) for k, n in counts.items())


def test_authors(got, tables, editions, books):
    latest = newest(tables["authors"])
    assert Counter(got("latest_author_records")) == Counter(tuple(r[c] for c in ("key", "name", "birth_date", "death_date", "revision")) for r in latest.values())
    counts = Counter(a for b in books for a in keys(b["authors"]))
    assert Counter(got("author_book_counts")) == Counter((a, latest[a]["name"] if a in latest else None, n) for a, n in counts.items())
    cited = Counter(a for e in editions for a in keys(e["authors"]))
    assert Counter(got("dangling_author_refs")) == as_rows({a: n for a, n in cited.items() if a not in latest})
    assert Counter(got("editions_with_known_authors")) == Counter((e["key"], e["title"]) for e in editions if keys(e["authors"]) & set(latest))
    years = gathered((a, _py_year(b["publish_date"])) for b in books for a in keys(b["authors"]))
    assert Counter(got("author_publication_span")) == Counter((a, min(y), max(y), len(y)) for a, y in years.items())


def test_same_book_under_several_keys(got, editions):
    fields = ["authors", "genres", "number_of_pages", "publish_date", "publishers", "title"]
    groups = gathered((repr([*[e[f] for f in fields], e["created"] and e["created"]["value"]]), e) for e in editions)
    want = Counter()
    for rows in groups.values():
        found = {e["key"] for e in rows}
        if len(found) > 1:
            want[min(found), len(found), len(rows), rows[0]["title"]] += 1
    assert Counter(got("near_duplicate_groups")) == want


def test_publishers(got, books):
    rows = [(p, b) for b in books for p in present(b["publishers"])]
    counts = Counter(p for p, _ in rows)
    assert Counter(got("editions_per_publisher")) == as_rows(counts)
    assert got("top_publishers") == sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10]
    lists = {(p, repr(b["authors"])) for p, b in rows}
    assert Counter(got("author_lists_per_publisher")) == as_rows(Counter(p for p, _ in lists))
    by_year = gathered((_py_year(b["publish_date"]), present(b["publishers"])) for b in books)
    assert Counter(got("publishers_per_publish_year")) == as_rows({y: len(set().union(*found)) for y, found in by_year.items()})
    mix = Counter((p, g) for p, b in rows for g in b["genres"])
    total = Counter(p for p, b in rows for _ in b["genres"])
    assert Counter(got("publisher_genre_mix")) == Counter((p, g, n, round(n / total[p], 6)) for (p, g), n in mix.items())


def test_genres(got, books):
    pages = gathered((g, b["number_of_pages"]) for b in books for g in b["genres"])
    assert Counter(got("pages_by_genre")) == Counter((g, len(n), min(n), max(n), round(sum(n) / len(n), 6)) for g, n in pages.items())
    assert Counter(got("genre_pair_counts")) == as_rows(Counter(p for b in books for p in combinations(sorted(present(b["genres"])), 2)))
    assert Counter(got("coauthor_pairs")) == as_rows(Counter(p for b in books for p in combinations(sorted(keys(b["authors"])), 2)))
    trend = Counter((_py_year(b["publish_date"]) // 10 * 10, g) for b in books for g in b["genres"])
    total = Counter()
    for (decade, _), n in trend.items():
        total[decade] += n
    assert Counter(got("genre_trends_by_decade")) == Counter((d, g, n, round(n / total[d], 6)) for (d, g), n in trend.items())


def test_catalog_size_and_bounds(got, editions, books):
    days = [_created_date(b["created"]["value"]) for b in books]
    months = sorted(Counter((d.year, d.month) for d in days).items())
    sums = accumulate(n for _, n in months)
    assert got("catalog_growth_by_month") == [(*month, n, total) for (month, n), total in zip(months, sums)]
    assert got("count_rows") == [(len(editions), len(books))]
    years, pages = [_py_year(b["publish_date"]) for b in books], [b["number_of_pages"] for b in books]
    assert got("column_bounds") == [(min(years), max(years), min(pages), max(pages), min(days), max(days))]
    assert Counter(got("titles_with_many_editions")) == as_rows({t: n for t, n in Counter(b["title"] for b in books).items() if n > 1})


def test_raw_records(got, editions):
    pages, titles = [e["number_of_pages"] for e in editions], [e["title"] for e in editions]
    want = [
        pages.count(None), sum(n is not None and n <= 20 for n in pages), titles.count(None), titles.count(""),
        sum(bool(t) and t.isspace() for t in titles), sum(e["genres"] is None for e in editions),
    ]
    assert got("count_violations") == [tuple(want)]
    shown = got("preview_editions")
    assert [k for k, _ in shown] == sorted(e["key"] for e in editions)[:20] and set(shown) <= {(e["key"], e["title"]) for e in editions}


def test_breakdowns(got, editions):
    def shape(text):
        return text and "".join("9" if c in "0123456789" else "a" if c.isalpha() or c.isdecimal() else c for c in text)

    dates = gathered((shape(e["publish_date"]), _py_year(e["publish_date"])) for e in editions)
    assert Counter(got("publish_date_patterns")) == Counter((p, len(y), len(y) - y.count(None)) for p, y in dates.items())
    works = gathered((e["works"][0]["key"], e) for e in editions if e["works"] and e["works"][0] and e["works"][0]["key"] is not None)
    want = Counter((w, len({e["key"] for e in rows}), len(present(e["title"] for e in rows))) for w, rows in works.items())
    assert Counter(got("editions_per_work")) == want
    formats = {((e["physical_format"] or "").strip().casefold() or None, e["key"]) for e in editions}
    assert Counter(got("format_breakdown")) == as_rows(Counter(f for f, _ in formats))
    languages = {(l, e["key"]) for e in editions for l in (keys(e["languages"]) if e["languages"] else [None])}
    assert Counter(got("language_breakdown")) == as_rows(Counter(l for l, _ in languages))
    subjects = Counter(s for s, _ in {(s, e["key"]) for e in editions for s in present(e["subjects"])})
    assert got("top_subjects") == sorted(subjects.items(), key=lambda x: (-x[1], x[0]))[:20]
