"""Editions whose work is hidden are linked back to it; rare and very common titles alike."""

import random

import pytest

from folio.operators import linkage
from folio.sources.tables import read_table

SCHEMA = """key string, revision long, title string, authors array<struct<key: string>>, publishers array<string>,
    languages array<struct<key: string>>, genres array<string>, publish_date string, works array<struct<key: string>>"""


def made_up(n_works=400):
    """Works of which every third shares its title with others; authors tell those apart."""
    r, rows, truth = random.Random(3), [], {}
    for w in range(n_works):
        title = "Common Title" if w % 3 == 0 else f"Title {w}"
        for e in range(4):
            key, hidden = f"e{w}-{e}", e == 3 and w % 2 == 0
            spelt = r.choice([title, title.upper(), f" {title}. "])
            rows.append((key, 1, spelt, [(f"a{w}",), None], [r.choice("pq")], None, r.choice([None, ["Art"]]), str(1950 + w % 60 + e), None if hidden else [(f"w{w}",)]))
            if hidden:
                truth[key] = f"w{w}"
    odd = [("x1", 1, None, None, None, None, None, None, None), ("x2", 1, " ! ", [], [], [], [], "", []), ("x3", 1, "Unheard of", [("a1",)], None, None, None, "1990", None)]
    return rows + odd + rows[:5], truth


@pytest.mark.parametrize("common", [200, 50])  # the shared title has 134 works
def test_hidden_works_are_found(spark, monkeypatch, common):
    monkeypatch.setattr(linkage, "COMMON_TITLE", common)
    rows, truth = made_up()
    got = {r.key: r.work for r in linkage.link_editions_to_works(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert got.keys() <= truth.keys()
    right = sum(truth[k] == w for k, w in got.items())
    assert right >= 0.95 * len(got) and right >= 0.9 * len(truth)


def test_odd_and_empty_tables(spark, odd_dir):
    editions = read_table(spark, odd_dir, "editions")
    found = linkage.link_editions_to_works(editions).collect()
    assert len({r.key for r in found}) == len(found) and all(0.8 <= r.probability <= 1 for r in found)
    assert linkage.link_editions_to_works(editions.limit(0)).count() == 0
