"""Queries without SQL statements, checked against plain-Python versions of
their rules on the odd-rows tables (nulls, repeats, repeated keys)."""

import csv
import datetime as dt
import io
import json
import re
import unicodedata
from collections import defaultdict

import pytest

from folio.plans import queries
from folio.sources.tables import read_table


@pytest.fixture(scope="module")
def odd_tables(spark, odd_dir):
    def load(name):
        return [r.asDict(recursive=True) for r in read_table(spark, odd_dir, name).collect()]

    return {t: load(t) for t in ["authors", "dump_lines", "shelf_lines", "editions"]}


def _kind_ok_string(v):
    return v is None or isinstance(v, str)


def _classify(line):
    """The dump-line rules written out directly with Python's JSON parser."""
    if line is None or line.strip() == "":
        return "blank"
    try:
        obj = json.loads(line)
    except ValueError:
        return "bad"
    if not isinstance(obj, dict):
        return "bad"
    for f in ("key", "title", "publish_date"):
        if not _kind_ok_string(obj.get(f)):
            return "bad"
    for f in ("number_of_pages", "revision"):
        v = obj.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not -(2**63) <= v < 2**63):
            return "bad"
    for f in ("genres", "publishers"):
        v = obj.get(f)
        if v is not None and (not isinstance(v, list) or not all(_kind_ok_string(x) for x in v)):
            return "bad"
    a = obj.get("authors")
    if a is not None:
        if not isinstance(a, list):
            return "bad"
        for e in a:
            if e is not None and (not isinstance(e, dict) or not _kind_ok_string(e.get("key"))):
                return "bad"
    c = obj.get("created")
    if c is not None and (not isinstance(c, dict) or not _kind_ok_string(c.get("type")) or not _kind_ok_string(c.get("value"))):
        return "bad"
    return "good"


def test_dump_quality_matches_python_rules(spark, odd_dir, odd_tables):
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    seen = defaultdict(set)
    for r in sorted(odd_tables["dump_lines"], key=lambda r: (r["file_name"], r["line_no"])):
        status = _classify(r["line"])
        w = want[r["file_name"]]
        w[0] += 1
        w[{"blank": 1, "good": 2, "bad": 3}[status]] += 1
        if status == "good":
            if r["line"] in seen[r["file_name"]]:
                w[4] += 1
            seen[r["file_name"]].add(r["line"])
    got = {r.file_name: list(r)[1:] for r in queries.dump_quality_by_file(spark, odd_dir).collect()}
    assert got == dict(want)


def test_shelf_counts_match_python(spark, odd_dir, odd_tables):
    lines = sorted(odd_tables["shelf_lines"], key=lambda r: r["line_no"])[1:]
    shelves = defaultdict(set)
    for r in lines:
        if r["line"].strip() == "":
            continue
        label, shelf, _code = next(csv.reader(io.StringIO(r["line"])))
        if shelf:
            shelves[label].add(shelf)
    books = [tuple(r) for r in queries.curated_catalog(spark, odd_dir).select("authors", "genres", "number_of_pages", "publish_date", "publishers", "title", "created").collect()]
    want = dict.fromkeys([None, *set().union(*shelves.values())], 0)
    for b in books:
        hit = set()
        for g in b[1]:
            hit |= shelves.get(g, set())
        for s in hit or {None}:
            want[s] += 1
    got = {r.shelf: r.book_count for r in queries.books_per_shelf(spark, odd_dir).collect()}
    assert got == want


def _norm(name):
    if name is None:
        return None
    n = " ".join(unicodedata.normalize("NFC", name).strip().split()).casefold()
    return n or None


def test_shared_names_match_python(spark, odd_dir, odd_tables):
    latest = {}
    for r in odd_tables["authors"]:
        if r["key"] not in latest or r["revision"] > latest[r["key"]]["revision"]:
            latest[r["key"]] = r
    keys = defaultdict(set)
    for k, r in latest.items():
        n = _norm(r["name"])
        if n:
            keys[n].add(k)
    want = {n: len(ks) for n, ks in keys.items() if len(ks) >= 2}
    got = {r.name_norm: r.key_count for r in queries.shared_author_names(spark, odd_dir).collect()}
    assert got == want


_DATE = re.compile(r"^\s*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?\s*$", re.S)


def _created_date(text):
    m = _DATE.match(text or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
    except ValueError:
        return None


def test_created_dates_match_python(spark, odd_dir, odd_tables):
    want = sorted(
        ((r["key"], _created_date(r["created"]["value"]) if r["created"] else None) for r in odd_tables["editions"]),
        key=repr,
    )
    got = sorted(((r.key, r.created_date) for r in queries.parse_created(spark, odd_dir).collect()), key=repr)
    assert got == want


def test_components_match_union_find_on_odd(spark, odd_dir):
    books = queries.curated_catalog(spark, odd_dir).select("authors").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (authors,) in books:
        keys = sorted({a["key"] for a in authors if a is not None and a["key"] is not None})
        for k in keys:
            find(k)
        for k in keys[1:]:
            a, b = find(keys[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for k in list(parent):
        members[find(k)].append(k)
    want = {k: min(g) for g in members.values() for k in g}
    got = {r.author: r.component for r in queries.coauthor_components(spark, odd_dir).collect()}
    assert got == want


def _created_ts(text):
    if text is None:
        return None
    t = text.strip()
    if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$", t):
        return None
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_created_timestamps_match_python(spark, odd_dir, odd_tables):
    want = sorted(
        ((r["key"], _created_ts(r["created"]["value"]) if r["created"] else None) for r in odd_tables["editions"]),
        key=repr,
    )
    got = sorted(((r.key, r.created_ts) for r in queries.parse_created(spark, odd_dir).collect()), key=repr)
    assert got == want


def test_ingested_values_match_python_json(spark, odd_dir, odd_tables):
    want = {}
    for r in odd_tables["dump_lines"]:
        if _classify(r["line"]) != "good":
            continue
        o = json.loads(r["line"])
        authors = o.get("authors")
        want[(r["file_name"], r["line_no"])] = (
            o.get("key"), o.get("title"), o.get("number_of_pages"), o.get("publish_date"), o.get("revision"),
            o.get("genres"), o.get("publishers"),
            None if authors is None else [None if a is None else a.get("key") for a in authors],
            None if o.get("created") is None else (o["created"].get("type"), o["created"].get("value")),
        )
    got = {}
    for r in queries.ingest_raw_dump(spark, odd_dir).collect():
        got[(r.file_name, r.line_no)] = (
            r.key, r.title, r.number_of_pages, r.publish_date, r.revision, r.genres, r.publishers,
            None if r.authors is None else [None if a is None else a.key for a in r.authors],
            None if r.created is None else (r.created.type, r.created.value),
        )
    assert got == want


def test_title_pairs_match_all_pairs_on_real_titles(spark, sf_small):
    titles = {_norm(r.title) for r in queries.curated_catalog(spark, sf_small).select("title").collect()}
    titles = sorted(t for t in titles if t)
    sets = [(t, set(t.split(" "))) for t in titles]
    want = {}
    for i, (a, sa) in enumerate(sets):
        for b, sb in sets[i + 1:]:
            inter = len(sa & sb)
            if inter and 5 * inter >= 4 * len(sa | sb):
                want[(a, b)] = inter / len(sa | sb)
    got = {(r.title_a, r.title_b): r.similarity for r in queries.title_near_duplicates(spark, sf_small).collect()}
    assert got == want


def test_created_statuses_match_python(spark, odd_dir, odd_tables):
    want = defaultdict(int)
    for r in odd_tables["editions"]:
        c = r["created"]
        if c is None:
            status = "missing_struct"
        elif c["value"] is None:
            status = "missing_value"
        elif _created_date(c["value"]) is None:
            status = "no_date"
        elif not 1950 <= _created_date(c["value"]).year <= 2021:
            status = "out_of_range"
        elif _created_ts(c["value"]) is None:
            status = "no_timestamp"
        else:
            status = "ok"
        want[status] += 1
    got = {r.status: r.row_count for r in queries.created_value_patterns(spark, odd_dir).collect()}
    assert got == dict(want)


def test_pagerank_matches_dense_solve_on_real_graph(spark, sf_small):
    import numpy as np

    pairs = queries.coauthor_pairs(spark, sf_small).collect()
    nodes = sorted({p.author_a for p in pairs} | {p.author_b for p in pairs})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for p in pairs:
        w[idx[p.author_a], idx[p.author_b]] = w[idx[p.author_b], idx[p.author_a]] = p.book_count
    n = len(nodes)
    exact = np.linalg.solve(np.eye(n) - 0.85 * (w / w.sum(axis=1, keepdims=True)).T, np.full(n, 0.15 / n))
    got = {r.author: r.rank for r in queries.coauthor_rank(spark, sf_small).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[a] - exact[idx[a]]) / exact[idx[a]] for a in nodes) < 1e-3


def _py_year(pd_):
    if pd_ is None:
        return None
    t = pd_[-4:].strip()
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t, flags=re.A) else None


def test_merged_catalog_matches_python(spark, odd_dir, odd_tables):
    feed = [r.asDict(recursive=True) for r in read_table(spark, odd_dir, "edition_changes").collect()]
    fields = ["title", "authors", "genres", "number_of_pages", "publish_date", "publishers"]

    def spark_order(v):
        # Spark's value ordering: NULL lowest, arrays and structs element by element.
        if v is None:
            return (0,)
        if isinstance(v, dict):
            return (1, tuple(spark_order(x) for x in v.values()))
        if isinstance(v, list):
            return (1, tuple(spark_order(x) for x in v))
        return (1, v)

    def base_order(r):
        # Highest revision; ties resolved by the largest field values, in field order.
        return (r["revision"], *[spark_order(r[f]) for f in fields + ["created"]])

    base = {}
    for r in odd_tables["editions"]:
        if r["key"] not in base or base_order(r) > base_order(base[r["key"]]):
            base[r["key"]] = r
    winners = {}
    for c in {c["change_id"]: c for c in feed}.values():
        k = (c["revision"], c["changed_at"], c["change_id"])
        if c["key"] not in winners or k > winners[c["key"]][0]:
            winners[c["key"]] = (k, c)
    first = {}
    for c in feed:
        first[c["key"]] = min(c["changed_at"], first.get(c["key"], c["changed_at"]))
    merged = {}
    for key in set(base) | set(winners):
        b = base.get(key)
        w = winners.get(key, (None, None))[1]
        if w is not None and (b is None or w["revision"] >= b["revision"]):
            if w["op"] == "delete":
                continue
            row = {f: w[f] for f in fields}
            row["created"] = b["created"] if b else {"value": first[key].isoformat(timespec="microseconds")}
        else:
            row = {f: b[f] for f in fields}
            row["created"] = b["created"]
        merged[key] = row
    tuples = set()
    for r in merged.values():
        created = r["created"]["value"] if r["created"] else None
        if any(r[f] is None for f in ["authors", "number_of_pages", "publish_date", "title"]) or created is None:
            continue
        y, d = _py_year(r["publish_date"]), _created_date(created)
        if r["genres"] is None or y is None or y <= 1950 or r["number_of_pages"] <= 20 or r["title"] == "":
            continue
        if d is None or not 1950 <= d.year <= 2021:
            continue
        tuples.add((r["title"], r["number_of_pages"], r["publish_date"], created))
    got = queries.curate_merged_catalog(spark, odd_dir)
    got_tuples = {(x.title, x.number_of_pages, x.publish_date, x.created) for x in got.collect()}
    assert got_tuples == tuples


def _paths(value, path, out):
    kinds = {type(None): "null", bool: "boolean", int: "integer", float: "number", str: "string", list: "array", dict: "object"}
    if isinstance(value, dict):
        for k, v in value.items():
            p = k if not path else path + "." + k
            out.add((p, kinds[type(v)]))
            _paths(v, p, out)
    elif isinstance(value, list):
        for v in value:
            out.add((path + "[]", kinds[type(v)]))
            _paths(v, path + "[]", out)


def test_discovered_paths_match_python(spark, odd_dir, odd_tables):
    kinds, lines = defaultdict(set), defaultdict(int)
    for r in odd_tables["dump_lines"]:
        try:
            obj = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        found = set()
        _paths(obj, "", found)
        for p, k in found:
            kinds[p].add(k)
        for p in {p for p, _ in found}:
            lines[p] += 1
    want = {p: (",".join(sorted(kinds[p])), lines[p]) for p in kinds}
    got = {r.field_path: (r.kinds, r.lines) for r in queries.discover_schema(spark, odd_dir).collect()}
    assert got == want
