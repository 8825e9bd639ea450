"""Graph and similarity operators against brute-force versions on small inputs."""

import itertools
import math
import random
import time
import unicodedata

import numpy as np
from pyspark.sql import functions as F

from folio.operators import graph as G
from folio.operators import similarity as S
from folio.operators.reports import coauthor_pairs

# Made-up author lists: two communities, an isolated author and a repeat.
LISTS = [["b", "a"], ["c", "b"], ["d"], ["e", "f"], ["f", "g", "e"], ["a", "a", "c"], ["h", "b"]]


def books(spark):
    rows = [([{"key": k} for k in l],) for l in LISTS]
    return spark.createDataFrame(rows, "authors array<struct<key:string>>")


def brute_components():
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for l in LISTS:
        for x in l:
            find(x)
        for x, y in itertools.combinations(set(l), 2):
            rx, ry = find(x), find(y)
            if rx != ry:
                parent[max(rx, ry)] = min(rx, ry)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_components_match_union_find(spark):
    got = {r.author: r.component for r in G.coauthor_components(books(spark)).collect()}
    assert got == brute_components()


def test_pagerank_matches_dense_solution(spark):
    pairs = coauthor_pairs(books(spark)).collect()
    nodes = sorted({p.author_a for p in pairs} | {p.author_b for p in pairs})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for p in pairs:
        w[idx[p.author_a], idx[p.author_b]] = w[idx[p.author_b], idx[p.author_a]] = p.book_count
    trans = w / w.sum(axis=1, keepdims=True)
    n = len(nodes)
    r = np.linalg.solve(np.eye(n) - 0.85 * trans.T, np.full(n, 0.15 / n))
    got = {row.author: row.rank for row in G.coauthor_rank(books(spark)).collect()}
    for name, value in zip(nodes, r):
        assert abs(got[name] - value) / value < 1e-3


def norm(t):
    return " ".join(unicodedata.normalize("NFC", t).split()).casefold()


def test_title_pairs_match_brute_force(spark):
    # Made-up titles with near-duplicates, case and spacing variants.
    titles = [
        "The Old Bridge", "the old  bridge", "Old Bridge The", "The Old Bridge Road", "A B C D E",
        "A B C D E F", "A B C D X", "Salt river songs", "salt river songs volume", "x", "X ", "Ünïcode café",
        "unicode cafe", "one two three four five six seven eight nine ten",
        "one two three four five six seven eight nine eleven",
    ]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = {(r.title_a, r.title_b): r.similarity for r in S.title_near_duplicates(df).collect()}
    distinct = sorted({norm(t) for t in titles if norm(t)})
    want = {}
    for a, b in itertools.combinations(distinct, 2):
        sa, sb = set(a.split(" ")), set(b.split(" "))
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.8:
            want[(a, b)] = j
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def test_titles_of_few_words_join_quickly(spark):
    # All made-up titles of three out of 60 words: only those with the same words are similar.
    word = spark.range(60).select(F.concat(F.lit("w"), "id").alias("w"))
    titles = word.toDF("a").crossJoin(word.toDF("b")).crossJoin(word.toDF("c")).select(F.concat_ws(" ", "a", "b", "c").alias("title"))
    start = time.monotonic()
    pairs = S.title_near_duplicates(titles).agg(F.count(F.lit(1)), F.min("similarity")).first()
    # Six titles have the same three words, and six the same two.
    assert tuple(pairs) == (15 * (math.comb(60, 3) + math.comb(60, 2)), 1.0)
    assert time.monotonic() - start < 60


def test_pairs_of_all_sizes_match_brute_force(spark):
    r = random.Random(3)
    sets = {}
    for i in range(300):  # made-up sets and near copies of them, of 1 to 40 words
        words = r.sample(range(60), r.choice([1, 3, 4, 5, 8, 9, 10, 12, 20, 38]))
        for copy in range(3):
            changed = words[r.randrange(3) if len(words) > 3 else 0 :] + r.sample(range(60, 70), r.randrange(3))
            sets[f"{i}-{copy}"] = [f"w{w}" for w in changed]
    df = spark.createDataFrame(list(sets.items()), "id string, tokens array<string>")
    for num, den in ((4, 5), (1, 2), (9, 10), (1, 1)):
        want = {}
        for (a, x), (b, y) in itertools.combinations(sorted(sets.items()), 2):
            i, u = len(set(x) & set(y)), len(set(x) | set(y))
            if i * den >= u * num:
                want[a, b] = i / u
        rows = S.similar_pairs(df, num, den).collect()
        assert len(rows) == len(want) and {(x.a, x.b): x.similarity for x in rows} == want
