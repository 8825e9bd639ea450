"""Names over time, totals, output shifts, core numbers and search, against plain-Python
versions on the odd-rows tables (nulls, repeats, repeated keys) and on small made-up ones."""

import math
import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import product

import pytest

from folio.operators.authors import author_names_at_creation
from folio.operators.graph import core_numbers
from folio.operators.reports import publisher_output_shifts
from folio.plans import queries

from tests.test_works_and_people import newest, tables, valid


def author_keys(r):
    return {a["key"] for a in r["authors"] or [] if a and a["key"] is not None}


def test_names_at_creation(spark, odd_dir, tables):
    from folio.functions.dates import created_timestamp

    texts = {r[c]["value"] for t, c in (("editions", "created"), ("authors", "last_modified")) for r in tables[t] if r[c]}
    read = {r.t: r.ts for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", created_timestamp("t").alias("ts")).collect()}
    time = lambda r, c: read[r[c]["value"]] if r[c] else None
    want = set()
    for r in tables["editions"]:
        created = time(r, "created")
        for author in author_keys(r):
            then = [(time(a, "last_modified"), a["revision"], a["name"]) for a in tables["authors"] if a["key"] == author and time(a, "last_modified")]
            then = [h for h in then if created and h[0] <= created]
            name, revision = max(then, key=lambda h: h[:2])[:0:-1] if then else (None, None)
            want.add((r["key"], created, author, name, revision))
    got = queries.author_names_at_creation(spark, odd_dir).collect()
    assert Counter(map(tuple, got)) == Counter(want)


def test_names_follow_renames(spark):
    stamp = lambda day: ("t", f"2010-01-{day:02d}T00:00:00")
    authors = [("a", "Old", stamp(3), 1), ("a", "New", stamp(9), 2), ("a", "Same day", stamp(9), 3), ("a", "No time", ("t", "unknown"), 4)]
    editions = [(f"e{day}", [("a",)] * 2, stamp(day)) for day in (1, 3, 8, 9, 20)] + [("e0", [("a",), None], None)]
    kind = "struct<type: string, value: string>"
    got = author_names_at_creation(
        spark.createDataFrame(editions, f"key string, authors array<struct<key: string>>, created {kind}"),
        spark.createDataFrame(authors, f"key string, name string, last_modified {kind}, revision long"),
    )
    assert {r.key: r.name for r in got.collect()} == {"e1": None, "e3": "Old", "e8": "Old", "e9": "Same day", "e20": "Same day", "e0": None}


def test_editions_before_birth(spark, odd_dir, tables):
    people, want = newest(tables["authors"]), set()
    for r in filter(valid, tables["editions"]):
        for a in author_keys(r) & people.keys():
            born = re.search(r"(?<![0-9])[0-9]{4}(?![0-9])", people[a]["birth_date"] or "")
            if born and int(r["publish_date"][-4:]) < int(born[0]):
                want.add((r["key"], a, people[a]["name"], int(born[0]), int(r["publish_date"][-4:])))
    assert Counter(map(tuple, queries.editions_before_author_birth(spark, odd_dir).collect())) == Counter(want)


def test_totals(spark, odd_dir, tables):
    want = defaultdict(set)
    for r in filter(valid, tables["editions"]):
        languages = {l["key"] for l in r["languages"] or [] if l and l["key"] is not None} or {None}
        form = (r["physical_format"] or "").strip().casefold() or None
        for by, language in product(product([True, False], repeat=3), languages):
            want[*by, *(v if b else None for b, v in zip(by, (int(r["publish_date"][-4:]), language, form)))].add(r["key"])
    got = queries.catalog_totals(spark, odd_dir).collect()
    assert {tuple(r)[:-1]: r.edition_count for r in got} == {k: len(v) for k, v in want.items()} and len(got) == len(want)


def test_output_shifts(spark):
    r = random.Random(1)
    series = {f"p{i}": {1960 + y: r.randrange(5) for y in range(r.randrange(1, 12))} for i in range(40)}
    series |= {"flat": dict.fromkeys(range(1990, 1999), 2), "two levels": {**dict.fromkeys(range(1990, 1995), 1), **dict.fromkeys(range(1995, 1999), 4)}}
    rows = [([p, p, None], y) for p, counts in series.items() for y, n in counts.items() for _ in range(n)] + [(["flat"], 2022), (None, 1990)]
    got = {x.publisher: x for x in publisher_output_shifts(spark.createDataFrame(rows, "publishers array<string>, publish_year int")).collect()}
    want = {}
    for p, counts in series.items():
        years = [y for y, n in counts.items() if n]
        n = [counts.get(y, 0) for y in range(min(years), max(years) + 1)] if years else []
        off = lambda part: sum((x - sum(part) / len(part)) ** 2 for x in part)
        if len(set(n)) > 1:
            splits = [(round(1 - (off(n[:s]) + off(n[s:])) / off(n), 9), -s) for s in range(1, len(n))]
            best = -max(splits)[1]
            want[p] = (min(years) + best, sum(n[:best]) / best, sum(n[best:]) / (len(n) - best), max(splits)[0])
    assert got.keys() == want.keys() and "flat" not in got and got["two levels"].shift_year == 1995
    for p, (year, before, after, explained) in want.items():
        assert (got[p].shift_year, got[p].mean_before, got[p].mean_after, got[p].explained) == (year, pytest.approx(before), pytest.approx(after), pytest.approx(explained))


def peel(links):
    near, core = defaultdict(set), {}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    k = 0
    while near:
        k = max(k, min(map(len, near.values())))
        for a in [a for a in near if len(near[a]) <= k]:
            core[a] = k
            for b in near.pop(a):
                near[b].discard(a) if b in near else None
    return core


@pytest.mark.parametrize("seed", [1, 2])
def test_core_numbers(spark, seed):
    r = random.Random(seed)
    links = {tuple(sorted(r.sample(range(40), 2))) for _ in range(90)} | {(0, i) for i in range(1, 60)} | {(100 + i, 101 + i) for i in range(12)}
    got = core_numbers(spark.createDataFrame(sorted(links), "u long, v long")).collect()
    assert {x.u: x.core for x in got} == peel(links)
    assert core_numbers(spark.createDataFrame([], "u long, v long")).count() == 0


def words(text):
    text = unicodedata.normalize("NFC", text or "").casefold()
    return "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text).split()


def test_search_scores(spark, odd_dir, tables):
    works, people = queries.build_works_table(spark, odd_dir).collect(), newest(tables["authors"])
    texts = {w.work: words(w.title) + [x for a in w.authors if a in people for x in words(people[a]["name"])] for w in works}
    mean = sum(map(len, texts.values())) / len(texts)
    holding = Counter(x for t in texts.values() for x in set(t))
    common = [w for w, _ in holding.most_common(3)]
    searches = (" ".join(common), f"{common[0].upper()}, {common[2]}-{common[0]}", "no such word at all", "")
    got = defaultdict(list)
    for r in queries.search_catalog(spark, odd_dir, searches).orderBy("position").collect():
        got[r.search].append((r.work, r.score))
    for s in searches:
        scores = {}
        for work, text in texts.items():
            for x in set(words(s)) & set(text):
                f, n = text.count(x), holding[x]
                part = math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(text) / mean))
                scores[work] = scores.get(work, 0) + part
        best = sorted(((work, round(x, 6)) for work, x in scores.items()), key=lambda x: (-x[1], x[0]))[:10]
        assert [w for w, _ in got[s]] == [w for w, _ in best] and [x for _, x in got[s]] == pytest.approx([x for _, x in best])
