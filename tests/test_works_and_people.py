"""Works, people, spellings and profiles, checked against plain-Python versions on the
odd-rows tables (nulls, repeats, repeated keys)."""

import json
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from folio.plans import queries
from folio.sources.tables import read_table
from tests.helpers import plain
from tests.test_brute_force import _classify, _created_date, _norm, _py_year

FIELDS = ["authors", "genres", "number_of_pages", "publish_date", "publishers", "title"]


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    names = ["authors", "dump_lines", "editions", "edition_changes"]
    return {t: [r.asDict(recursive=True) for r in read_table(spark, odd_dir, t).collect()] for t in names}


def valid(r, but_year=False):
    created = r["created"] and r["created"]["value"]
    if created is None or any(r[f] is None for f in FIELDS if f != "publishers"):
        return False
    day, year = _created_date(created), _py_year(r["publish_date"])
    good_year = but_year or (year is not None and year > 1950)
    return bool(good_year and r["number_of_pages"] > 20 and r["title"] and day and 1950 <= day.year <= 2021)


def record(r):
    return plain([*[r[f] for f in FIELDS], r["created"]["value"]])


def catalog(editions):
    return {record(r): r for r in editions if valid(r)}.values()


def newest(rows):
    found = {}
    for r in rows:
        if r["key"] not in found or r["revision"] > found[r["key"]]["revision"]:
            found[r["key"]] = r
    return found


def counted(rows):
    return Counter(plain(list(r)) for r in rows)


def test_works(spark, odd_dir, tables):
    works = defaultdict(list)
    for r in tables["editions"]:
        if valid(r) and r["works"] and r["works"][0] and r["works"][0]["key"] is not None:
            works[r["works"][0]["key"]].append(r)
    want = Counter()
    for work, rows in works.items():
        titles = Counter(t for t, _ in {(r["title"], r["key"]) for r in rows})
        authors = {a["key"] for r in rows for a in r["authors"] if a and a["key"] is not None}
        genres = {g for r in rows for g in r["genres"] if g is not None}
        years = [_py_year(r["publish_date"]) for r in rows]
        title = min(titles, key=lambda t: (-titles[t], t))
        want[plain([work, title, sorted(authors), sorted(genres), len({r["key"] for r in rows}), min(years), max(years)])] += 1
    assert counted(queries.build_works_table(spark, odd_dir).collect()) == want


def test_author_names(spark, odd_dir, tables):
    names = {k: r["name"] for k, r in newest(tables["authors"]).items()}
    want = Counter(
        plain([r["title"], [names.get(a["key"]) if a else None for a in r["authors"]], r["genres"], r["number_of_pages"], _py_year(r["publish_date"])])
        for r in catalog(tables["editions"])
    )
    assert counted(queries.catalog_with_author_names(spark, odd_dir).collect()) == want


def test_one_key_per_person(spark, odd_dir, tables):
    groups = defaultdict(list)
    for key, r in newest(tables["authors"]).items():
        year = re.search(r"(?<![0-9])[0-9]{4}(?![0-9])", r["birth_date"] or "")
        groups[_norm(r["name"])].append((key, year and year[0]))
    person = {}
    for name, members in groups.items():
        if name and len({y for _, y in members if y}) <= 1:
            person |= {k: min(members)[0] for k, _ in members}
    assert any(k != p for k, p in person.items())
    want = set()
    for r in catalog(tables["editions"]):
        authors = [a and {"key": person.get(a["key"], a["key"])} for a in r["authors"]]
        want.add(record({**r, "authors": authors}))
    assert counted(queries.unify_duplicate_authors(spark, odd_dir).collect()) == Counter(want)


def test_standard_genres(spark, odd_dir, tables):
    def form(genre):
        folded = unicodedata.normalize("NFC", genre).casefold()
        return re.sub(r"[\W_]+", " ", folded).strip()  # the tables' genres hold no bare marks

    spellings, forms = Counter(), Counter()
    for r in catalog(tables["editions"]):
        genres = {g for g in r["genres"] if g is not None and form(g)}
        spellings.update(genres)
        forms.update({form(g) for g in genres})
    want = {}
    for g in spellings:
        same = [s for s in spellings if form(s) == form(g)]
        want[g] = (min(same, key=lambda s: (-spellings[s], s)), forms[form(g)])
    got = queries.standardize_genres(spark, odd_dir).collect()
    assert len(got) == len(want) and {r.genre: (r.standard, r.book_count) for r in got} == want


def test_field_profile(spark, odd_dir, tables):
    got = {r.field: tuple(r)[1:] for r in queries.profile_editions(spark, odd_dir).collect()}
    assert set(got) == set(tables["editions"][0])
    for field, found in got.items():
        values = [r[field] for r in tables["editions"]]
        empty, null = sum(v in ("", []) for v in values), values.count(None)
        assert found == (null, empty, len(values) - null - empty, len({json.dumps(v) for v in values if v is not None}))


def test_unread_years(spark, odd_dir, tables):
    want = {}
    for r in tables["editions"]:
        if valid(r, but_year=True) and not re.fullmatch("[0-9]{4}", r["publish_date"][-4:]):
            year = re.search(r"(?<![0-9])[0-9]{4}(?![0-9])", r["publish_date"])
            if year and int(year[0]) > 1950:
                want[record(r)] = int(year[0])
    got = queries.recover_unread_years(spark, odd_dir).collect()
    assert len(got) == len(want) and {plain(list(r)[:7]): r.publish_year for r in got} == want


def test_lookup(spark, odd_dir, tables):
    key = next(k for k, n in Counter(r["key"] for r in tables["editions"]).items() if n > 1)
    want = Counter((r["key"], r["title"]) for r in tables["editions"] if r["key"] == key)
    assert counted(queries.lookup_by_key(spark, odd_dir, key, "KEY", ("key", "title")).collect()) == want
    assert queries.lookup_by_key(spark, odd_dir, "no such key").isEmpty()


def test_revision_history_agrees_with_the_merge(spark, odd_dir, tables):
    rows = queries.edition_revision_history(spark, odd_dir).collect()
    changes = {c["change_id"]: c for c in tables["edition_changes"]}.values()
    claimed = Counter((c["key"], c["revision"]) for c in changes)
    dumped = {(r["key"], r["revision"]) for r in tables["editions"]}
    assert {(r.key, r.revision): (r.in_dump, r.change_count) for r in rows} == {k: (k in dumped, claimed[k]) for k in dumped | set(claimed)}
    assert len(rows) == len(dumped | set(claimed))
    merged = queries.upsert_edition_changes(spark, odd_dir).select("key", "revision", "source").collect()
    assert counted(merged) == Counter((r.key, r.revision, r.outcome) for r in rows if r.outcome in ("base", "change"))


def test_lenient_reading(spark, tables, odd_dir):
    good = {(r.file_name, r.line_no): plain(list(r)) for r in queries.ingest_raw_dump(spark, odd_dir).collect()}
    got = {(r.file_name, r.line_no): plain(list(r)) for r in queries.scan_json(spark, odd_dir).collect()}
    assert set(got) == {(r["file_name"], r["line_no"]) for r in tables["dump_lines"] if _classify(r["line"]) != "blank"}
    assert {k: got[k] for k in good} == good
    lines = [  # made up for this test
        '{"key": "a", "number_of_pages": "12", "title": 5, "revision": 2}',
        '{"key": "b", "authors": ["x"], "genres": ["g", null], "created": {"value": 3}}',
        '{"key": "c"} {"key": "d"}', '["e"]', '{"key": "f', " ",
    ]
    from folio.sources.json_lines import read_leniently

    df = spark.createDataFrame([("f", n, line) for n, line in enumerate(lines)], "file_name string, line_no long, line string")
    rows = sorted(read_leniently(df).collect(), key=lambda r: r.line_no)
    assert [(r.key, r.number_of_pages, r.title, r.revision, r.authors, r.genres, r.created) for r in rows] == [
        ("a", None, None, 2, None, None, None), ("b", None, None, None, None, ["g", None], None), *[(None,) * 7] * 3
    ]


def test_refreshed_catalog(spark, odd_dir, tables):
    staged = [json.loads(r["line"]) for r in tables["dump_lines"] if _classify(r["line"]) == "good"]
    for r in staged:
        r["created"] = r.get("created") and {"value": r["created"].get("value")}
        r |= {f: r.get(f) for f in FIELDS}
        r["authors"] = r["authors"] and [a and {"key": a.get("key")} for a in r["authors"]]
    want = {record(r) for r in [*tables["editions"], *staged] if valid(r)}
    got = queries.refresh_catalog_from_dump(spark, odd_dir).collect()
    assert Counter(plain(list(r)[:7]) for r in got) == Counter(want)
