"""The corpus operators against plain versions of what they promise, over small rows made up
for the tests: nulls, empty and long texts, repeated rows and columns with clashing names."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from folio.llm import benchmark_overlap, chat_format, language_model, mixing, quality_forest, repeated_passages, simhash, surrogates

DOCUMENTS = "doc_id long, text string, lang string, source string, n_words string"


def documents():
    r = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["Ünï", "The", "the"]
    said = lambda n: " ".join(r.choice(words) for _ in range(n))
    shared, base = said(70), said(200)
    texts = [None, "", " \t\n", "one", said(3000), base, base, base.replace(" w1 ", " w2 "), f"{said(40)}\n{shared} {said(30)}", f"{shared}\t{said(9)}", said(25) + " ab" * 200]
    texts += [said(r.randrange(1, 120)) for _ in range(40)]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    return [*rows, (None, base, "en", "s1", "clash")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCUMENTS).repartition(3)


def split(text):
    return (text or "").encode().split()


def test_repeated_passages_equal_plain_search(docs):
    first, rows = {}, {i: split(t) for i, t, *_ in documents() if i is not None}
    for i in sorted(rows):
        for k in range(len(rows[i]) - 49):
            first.setdefault(tuple(rows[i][k : k + 50]), i)
    for sketch in ({}, {"bits": 4, "hot_rows": 1}):  # one with room, and one that is full
        got = repeated_passages.remove_repeated(docs, **sketch).collect()
        assert len(got) == len(rows) + 1 and got[0].n_words != "clash"
        for r in got:
            words = rows.get(r.doc_id, [])
            gone = {j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < r.doc_id for j in range(k, k + 50)}
            assert r.n_removed == len(gone)
            if r.doc_id is not None:
                assert r.kept_text.encode() == b" ".join(w for j, w in enumerate(words) if j not in gone)


def plain_fingerprint(text):
    words = [w.decode() for w in split(text)]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(docs):
    got = simhash.near_duplicate_groups(docs, ["doc_id", "text"]).collect()
    prints = {(r.doc_id, r.text): plain_fingerprint(r.text) for r in got}
    assert all(r.fingerprint % 2**64 == prints[r.doc_id, r.text] for r in got) and len(got) == len(documents())
    label = {p: p for p in prints.values()}
    for _ in label:
        label = {a: min(label[b] for b in label if (a ^ b).bit_count() <= 4) for a in label}
    for r in got:
        group = [k[0] for k, p in prints.items() if label[p] == label[r.fingerprint % 2**64]]
        assert r.component_id == min(i for i in group if i is not None)
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in got})


def test_unrelated_documents_stay_without_ids_or_with_a_shared_one(spark):
    r = random.Random(6)
    texts = [" ".join(f"w{r.randrange(10**6)}" for _ in range(60)) for _ in range(8)]
    rows = [*((None, t) for t in texts[:5]), (None, texts[0]), (7, texts[5]), (7, texts[6]), (8, texts[6]), (None, texts[7]), (9, texts[7])]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [*((None, t) for t in texts[:5]), (7, texts[5]), (7, texts[6]), (9, texts[7])]
    assert Counter(map(tuple, kept)) == Counter(expected)


def test_links_reach_as_far_as_all_pairs_in_large_groups(spark):
    r = random.Random(1)
    center = r.getrandbits(64)
    values = list({center ^ sum(1 << b for b in r.sample(range(64), r.randrange(0, 4))) for _ in range(600)})
    frame = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint long")
    found = simhash.links(frame, group_rows=50).collect()
    seen, reach = {int(np.uint64(center).view(np.int64))}, 0
    while len(seen) > reach:
        reach = len(seen)
        seen |= {x for u, v in found if u in seen or v in seen for x in (u, v)}
    assert len(seen) >= len(values)


@pytest.mark.parametrize("size, bits, tile, radius", [(60, 64, 512, 26), (300, 11, 16, 2), (300, 14, 64, 2), (1200, 12, 512, 1)])
def test_tiles_connect_what_all_pairs_connect(size, bits, tile, radius):
    r = random.Random(size)
    prints = np.array(sorted({r.getrandbits(bits) for _ in range(size)}), np.uint64)
    u, v = simhash.link_tile_group(prints, radius, tile)
    first = {int(p): int(p) for p in prints} | dict(zip(u.tolist(), v.tolist()))
    groups, left = [], {int(p) for p in prints}
    while left:
        group, new = set(), [left.pop()]
        while new:
            x = new.pop()
            group.add(x)
            near = {y for y in left if (x ^ y).bit_count() <= radius}
            left -= near
            new.extend(near)
        groups.append(group)
    assert len(groups) == len(set(first.values())) and all(len({first[x] for x in g}) == 1 for g in groups)


def test_benchmark_overlap_equals_plain_search(spark, docs):
    texts = {i: t for i, t, *_ in documents()}
    items = [(1, " ".join(texts[4].split()[30:55])), (2, "W7, w8"), (10, None), (11, "..."), (12, texts[8].upper()), (None, "w1"), (2, "w9")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: benchmark_overlap.search_words((t or "").encode())
    windows = [(tuple(w[i : i + 10]), n) for n, t in items for w in [words(t)] for i in range(max(1, len(w) - 9)) if w]
    for block in (500_000, 1):
        got = benchmark_overlap.find_overlap(docs, benchmark, block_windows=block).collect()
        assert len(got) == len(documents())
        for r in got:
            w, hit, names = words(r.text), set(), set()
            for window, n in windows:
                for i in range(len(w)):
                    if tuple(w[i : i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        names |= {str(n)} - {"None"}
            assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(w), len(hit), sorted(names), bool(hit))
    assert benchmark_overlap.clean_documents(docs, benchmark.limit(0)).count() == len(documents())


def test_rule_statistics_equal_plain_counts():
    texts = [(t or "").encode() for _, t, *_ in documents()] + [b"a # b\n\na # b\nx|y", "é ü".encode() * 30]
    got = quality_forest.statistics(texts)
    for i, text in enumerate(texts):
        words, lines = text.split(), [x for x in text.split(b"\n") if x.split()]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        expected = (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in b"#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert tuple(int(got[c][i]) for c in quality_forest.COUNTS) == expected


def test_forest_rejects_junk_and_keeps_sound_documents(spark):
    r = random.Random(9)
    sound = lambda: " ".join("".join(r.choice("abcdefgh") for _ in range(r.randrange(2, 9))) for _ in range(150)) + "."
    junk = lambda: " ".join(w + "***" for w in sound().split())
    rows = [(i, junk() if i % 5 == 0 else sound()) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, quality int")
    judged = quality_forest.judge(docs, quality_forest.fit(docs, labels)).where("doc_id >= 400").collect()
    assert sum(x.kept == (x.doc_id % 5 > 0) for x in judged) >= 0.97 * len(judged)
    assert quality_forest.fit(docs, labels.limit(0)) is None
    assert quality_forest.good_documents(docs, labels.limit(0)).columns == docs.columns


def test_scores_equal_plain_counts_and_model_beats_them(spark):
    r = random.Random(2)
    tongues = [[f"{a}{i}" for i in range(60)] for a in "xyz"]
    rows = [(i, " ".join(r.choices(tongues[i % 3], k=r.randrange(5, 60))) + f" rare{i // 2}") for i in range(500)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {x.doc_id: x for x in language_model.score_documents(docs, "doc_id % 5 = 1", passes=6, max_shared=150).collect()}
    counts = Counter(w for i, t in rows if i % 5 != 1 for w in [*split(t), None])
    size = sum(counts.values())
    for i, t in rows:
        tokens = [*split(t), None]
        base = sum(math.log10((counts[w] + 0.5) / (size + 0.5 * (len(counts) + 1))) for w in tokens)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), size)
    held = [x for x in got.values() if x.held_out]
    assert sum(x.score for x in held) > 0.95 * sum(x.base_score for x in held)
    assert language_model.score_documents(docs.limit(0), "false").count() == 0


def test_conversations_read_back(spark):
    odd = ["</s>[INST] ok [/INST]", "\\</s>", "<\\/s>", "", None, "<|end|>\\", "plain"]  # made up, to look like template marks
    rows = [(c, t, ["user", "assistant", None][t % 3], odd[(c + t) % 7]) for c in range(9) for t in range(6)] * 2
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(turns)).collect()}
    for c in range(9):
        own = sorted(((t, r or "", x or "") for i, t, r, x in rows if i == c))
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_template_that_rewrites_history_is_found():
    last_only = lambda turns, opened=None: "".join(f"[{t if i == len(turns) - 1 else '...'}]" for i, (_, t) in enumerate(turns)) + "[" * (opened is not None)
    assert chat_format.locate_turns([("user", "a"), ("user", "b")], last_only)[1] is None


def test_mixture_keeps_budget_and_pass_limit(docs):
    used = mixing.mix_sources(docs, max_passes=3.0).collect()
    tokens, each = Counter(), Counter()
    for i, t, _, s, _ in documents():
        each[s] += len(split(t))
    for r in used:
        tokens[r.source] += r.n_tokens
    assert all(tokens[s] <= 3 * each[s] for s in each)
    # The last pass of a source stops before the document that would exceed its budget.
    longest = max(len(split(t)) for _, t, *_ in documents())
    assert sum(each.values()) - longest <= sum(tokens.values()) <= sum(each.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    sizes = np.array([1000.0, 100.0, 10.0])
    exponent = mixing.mixing_exponent(sizes, 1110, None, target_entropy=0.8)
    assert mixing.entropy(mixing.weights(sizes, exponent)) == pytest.approx(0.8)


def test_surrogates_are_consistent_distinct_and_of_the_same_format(spark):
    # All people, numbers and addresses are made up.
    text = "Mr. John Smith (john.smith@mail.example.com, +1 (743) 555-3824) met Frau Müller. Smith paid with 4111 1111 1111 1111 from 10.2.3.4."
    new, counts = surrogates.replace_entities(text, b"key")
    assert counts == {"name": 4, "email": 1, "phone": 1, "card": 1, "ip": 1}
    assert not any(x in new for x in ("Smith", "Müller", "john.smith", "555-3824", "4111 1111", "10.2.3.4"))
    first, second = new.split(" ")[2], new.split(" met ")[1].split(". ")[1].split(" ")[0]
    assert first == second and new.split(" ")[1] in surrogates.MALE
    numbers = [f"{i:016d}" for i in range(0, 3000, 7)]
    replaced = [surrogates.surrogate("card", n, b"key") for n in numbers]
    assert len(set(replaced)) == len(numbers)
    assert all(surrogates.luhn_valid(a) == surrogates.luhn_valid(b) for a, b in zip(numbers, replaced))
    docs = spark.createDataFrame([(1, None, 2), (2, "clean text", 2), (2, text, 2)], "doc_id long, text string, n_replaced int")
    assert [r.text for r in surrogates.replace_personal_data(docs.coalesce(1), "key").collect()] == [None, "clean text", new]


def test_people_named_in_one_text_stay_apart():
    for names in (surrogates.MALE, surrogates.FEMALE, surrogates.MALE_CYRILLIC, surrogates.FEMALE_CYRILLIC):
        new, _ = surrogates.replace_entities(", ".join(f"Dr {n}" for n in names), b"key")
        people = [x.removeprefix("Dr ") for x in new.split(", ")]
        assert sorted(people) == sorted(names) and not any(a == b for a, b in zip(people, names))
        assert people == [surrogates.replace_entities(f"Dr {n}", b"key")[0].removeprefix("Dr ") for n in names]


def test_named_secrets_are_replaced():
    text = 'login password=e3b0c442ed98, token = "Abc_42xyz" and the secret: nobody knows'  # made up for this test
    new, counts = surrogates.replace_entities(text, b"key")
    assert counts == {"key": 2} and "e3b0c442ed98" not in new and "Abc_42xyz" not in new
    assert new.startswith("login password=") and new.endswith("the secret: nobody knows")


def test_texts_that_share_an_id_are_cut_apart(spark):
    said = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    rows = [(1, said(0, 60), 7, "x"), (2, said(0, 55) + " end", 7, "x"), (2, said(100, 170), 7, "x"), (2, said(5, 60), 7, None)]
    got = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string, runs int, tag string"))
    assert got.columns == ["doc_id", "text", "runs", "tag", "n_words", "n_removed", "kept_text"]
    assert [(r.n_removed, r.runs) for r in got.orderBy("n_words", "n_removed").collect()] == [(55, 7), (55, 7), (0, 7), (0, 7)]


def test_mixture_equals_a_plain_one(spark):
    r = random.Random(2)
    rows = [(i, "w " * r.randrange(0, 30), "abc"[i % 7 % 3], 5, 6) for i in range(300)] + [(300, "w " * 900, "one", 5, 6), (301, "w " * 950, "one", 5, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rest int, order int").repartition(5)
    got = mixing.mix_sources(docs, budget=1500.0, max_passes=None).collect()
    assert {(x.rest, x.order) for x in got} == {(5, 6)}
    for source in ("a", "b", "c", "one"):
        due = 1500 / 4  # the flattest mixture gives each source a quarter
        each = {i: len(t.split()) for i, t, s, *_ in rows if s == source}
        used = sorted((x["pass"], x.position, x.doc_id, x.n_tokens) for x in got if x.source == source)
        whole, rest = divmod(due, sum(each.values()))
        assert Counter(u[2] for u in used if u[0] < whole) == Counter({i: whole for i in each} if whole else {})
        last = [u for u in used if u[0] == whole]
        total, left = sum(u[3] for u in last), set(each) - {u[2] for u in last}
        assert len(last) == 1 if source == "one" else total <= rest < total + max(each[i] for i in left)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert repeated_passages.remove_repeated(none).count() == surrogates.replace_personal_data(none, "key").count() == 0
    assert simhash.near_duplicate_groups(none, ["doc_id"]).count() == simhash.one_of_each_group(none).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.read_back(chat_format.format_conversations(turns)).count() == 0
