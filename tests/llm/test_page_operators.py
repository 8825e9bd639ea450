"""URL verdicts and main text extraction over small pages made up for the tests."""

import random
from itertools import combinations, product

import numpy as np
import pytest

from folio.llm import main_text, page_layouts, url_rules

RULES = [url_rules.ListedRule("allow", "org", "/"), url_rules.ListedRule("block", "a.org", "/x/"), url_rules.ListedRule("block", "com", "/bad/")]


def test_listed_rules_and_mined_combinations(spark):
    urls = [f"http://shop{i}.com/bad/{i}" for i in range(40)] + [f"http://Site{i}.ORG/good/{i}?q#f" for i in range(40)]
    cases = {
        "https://b.A.org/x/1": ("b.a.org", "/x/1", "a.org/x/", "block"),
        "https://ba.org/x/1": ("ba.org", "/x/1", "org/", "allow"),
        "https://a.org": ("a.org", "", None, "allow"),
        "https://new.net/bad/7": ("new.net", "/bad/7", None, "block"),
        "https://new.net/good/7": ("new.net", "/good/7", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in [*urls, *cases, *cases]], "url string, host string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, RULES, min_support=0.05).collect()}
    assert {u: got[u] for u in cases} == cases
    assert url_rules.judge_urls(pages.limit(0), RULES).count() == 0


def test_mined_rules_equal_a_count_of_all_combinations(spark):
    r = random.Random(3)
    rows = [([t for t in "abcdefg" if r.random() < 0.5], r.choice(["allow", "block"])) for _ in range(60)]
    rows = [(t + ["g2"] * ("g" in t), "block" if {"a", "b"} <= set(t) else v) for t, v in rows]
    rules, alike = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.05, 0.7)
    wanted = {}
    for tokens in (frozenset(c) for k in (1, 2, 3) for c in combinations("abcdefg", k)):
        verdicts = [v for t, v in rows if tokens <= set(t)]
        for v in set(verdicts):
            n, said = len(verdicts), verdicts.count(v)
            if said >= 3 and said / n >= 0.7 and (said + 1) / (n + 2) >= 0.7:
                wanted[tokens, v] = said / n
    wanted = {(t, v): c for (t, v), c in wanted.items() if not any(s < t and w == v and d >= c for (s, w), d in wanted.items())}
    got = {(x.tokens, x.verdict): x.confidence for x in rules}
    assert got == pytest.approx(wanted) and wanted
    assert alike["g2"] == alike["g"] == "g"


def test_many_shared_words_and_many_rules(spark):
    shared = "-".join(f"word{i}x" for i in range(30))
    urls = [f"http://{'ad' if i % 2 else 'news'}{i % 7}.{'com' if i % 2 else 'org'}/{'bad' if i % 2 else 'good'}/{shared}/p{i}" for i in range(1000)]
    new = [f"http://a.net/bad/{shared}/1", "http://a.net/bad/1", f"http://a.net/good/{shared}"]
    rows = spark.createDataFrame([(u,) for u in urls + new], "url string")
    got = {r.url: r.verdict for r in url_rules.judge_urls(rows, RULES).collect()}
    assert [got[u] for u in new] == ["block", "block", "allow"]


def test_extraction_on_unseen_layouts_and_odd_pages(spark):
    trees = main_text.fit(examples=400)
    pages = [main_text.Page(h) for h in page_layouts.example_pages(200, seed=77)]
    wanted = [" ".join(t for node, t in p.blocks() if p.label[node]) for p in pages]
    assert np.mean([a == b for a, b in zip(wanted, main_text.extract(pages, trees))]) > 0.85
    html = (
        "<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><script>var t='</p>';</script><article><h1>A &amp; B</h1>"
        "<p>One <b>t</b>wo\n three.<p>Next, with a longer sentence.</article><footer>&copy; Someone</footer></body></html>"
    )
    rows = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<p"), (1, html)], "page_id long, html string")
    got = [r.text for r in main_text.extract_main_text(rows.coalesce(1), trees=trees).collect()]
    assert got[0] == got[4] == "A & B One two three. Next, with a longer sentence." and got[1] == got[2] == ""


def test_no_node_is_kept_below_a_dropped_one():
    pages = [main_text.Page(h) for h in page_layouts.example_pages(30, seed=5)]
    _, parent, first = main_text.describe(pages)
    kept = main_text.choose(np.random.default_rng(0).normal(size=len(parent)), parent, first)
    assert kept[parent[kept]].all()


def test_chosen_nodes_are_the_likeliest_of_all_valid_sets():
    random_ = np.random.default_rng(8)
    for _ in range(40):
        n = int(random_.integers(1, 9))
        parent = np.array([0, *[random_.integers(0, i) for i in range(1, n)]])
        odds = random_.normal(size=n) * 2
        valid = [k for k in product([False, True], repeat=n) if k[0] and all(k[p] or not k[i] for i, p in enumerate(parent))]
        best = max(valid, key=lambda k: sum(o if kept else 0 for o, kept in zip(odds, k)))  # log odds: kept against dropped
        assert main_text.choose(odds, parent, np.array([0, n])).tolist() == list(best)
