"""What edits changed and how dump files drift, against plain-Python versions on the odd-rows tables."""

from collections import defaultdict

import pytest

from folio.operators.changes import VALUE_FIELDS
from folio.plans import queries
from folio.sources.json_lines import parse_dump_lines
from folio.sources.tables import DUMP_LINES, read_table
from tests.helpers import plain
from tests.test_brute_force import _created_date, _py_year
from tests.test_works_and_people import tables


def values(r):
    return [None] * 6 if r.get("op") == "delete" else [plain(r[f]) for f in VALUE_FIELDS]


def test_changed_fields(spark, odd_dir, tables):
    feed = {c["change_id"]: c for c in tables["edition_changes"]}
    claims, dump = defaultdict(list), defaultdict(list)
    for c in feed.values():
        claims[c["key"], c["revision"]].append(c)
    for r in tables["editions"]:
        dump[r["key"], r["revision"]].append(values(r))
    known = defaultdict(set)
    for key, revision in [*claims, *dump]:
        known[key].add(revision)
    want = {}
    for i, c in feed.items():
        last = max((r for r in known[c["key"]] if r < c["revision"]), default=None)
        at = (c["key"], last)
        states = [values(max(claims[at], key=lambda x: (x["changed_at"], x["change_id"])))] if at in claims else dump.get(at, [[None] * 6])
        differ = [f for n, f in enumerate(VALUE_FIELDS) if not any(s[n] == values(c)[n] for s in states)]
        want[i] = (c["key"], c["op"], last, sorted(differ))
    got = queries.edit_field_changes(spark, odd_dir).collect()
    assert {r.change_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_drift(spark, odd_dir, tables):
    lines = read_table(spark, odd_dir, DUMP_LINES).unionByName(spark.createDataFrame([("broken", 1, "{")], "file_name string, line_no long, line string"))
    from folio.operators.drift import dump_drift

    files = defaultdict(list, {r.file_name: [] for r in lines.select("file_name").distinct().collect()})
    for r in parse_dump_lines(lines)[0].collect():
        files[r.file_name].append(r.asDict(recursive=True))
    day = lambda r: _created_date(r["created"]["value"]) if r["created"] and r["created"]["value"] is not None else None
    measures = {"number_of_pages": lambda r: r["number_of_pages"], "publish_year": lambda r: _py_year(r["publish_date"]), "created_year": lambda r: day(r) and day(r).year}
    missing = lambda x: x.count(None) / len(x) if x else None
    got = {(r.file_name, r.measure): tuple(r)[2:] for r in dump_drift(read_table(spark, odd_dir, "editions"), lines).collect()}
    assert len(got) == 3 * len(files) and got["broken", "publish_year"][::2] == (None, None)
    for name, measure in measures.items():
        held = [measure(r) for r in tables["editions"]]
        for file, records in files.items():
            own = [measure(r) for r in records]
            a, b = ([x for x in side if x is not None] for side in (own, held))
            share = lambda side, x: sum(v <= x for v in side) / len(side)
            distance = max(abs(share(a, x) - share(b, x)) for x in {*a, *b}) if a and b else None
            assert got[file, name] == pytest.approx((missing(own), missing(held), distance))
