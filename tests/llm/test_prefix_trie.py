"""Common beginnings of conversations against a plain count. All turns are made up."""

import hashlib
import random
from collections import defaultdict

from folio.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def plain_nodes(rows):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns, _ in rows:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)
    below = lambda node: [node, *(x for c in children[node] for x in below(c))]
    for node, ids in members.items():
        inside = below(node)
        yield (
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
            sum(not children[x] for x in inside), sum((len(members[x]) - 1) * len(x[-1][1]) for x in inside if x),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )


def test_nodes_equal_a_plain_count(spark):
    r = random.Random(8)
    turn = lambda few: ("user" if few else r.choice(["user", None]), r.choice(["a", "bé", None, ""][: 2 if few else 4]))
    rows = [(c - 20, [turn(c % 3) for _ in range(r.choice([0, 1, 2, 3, 9, 33]))], "clash") for c in range(150)]
    rows += [(c, [("user", "hot")] * (c % 2 + 1), "clash") for c in range(70_000, 70_300)] + [(-99, None, None)]
    conversations = spark.createDataFrame(rows, SCHEMA).repartition(3)
    wanted = sorted(plain_nodes(rows), key=repr)
    for turns_per_task in (500_000, 150):  # one share of the tree, and several
        assert sorted(map(tuple, prefix_trie.shared_beginnings(conversations, turns_per_task).collect()), key=repr) == wanted


def test_no_conversations_no_nodes(spark):
    assert prefix_trie.shared_beginnings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_exit_nodes_are_the_deepest_on_a_path():
    r = random.Random(5)
    digest = lambda *turns: b"".join(hashlib.blake2b(repr(turns[: i + 1]).encode(), digest_size=16).digest() for i in range(len(turns)))
    trie, paths = prefix_trie.ZFastTrie(), {digest(*(r.randrange(2) for _ in range(r.randrange(1, 40)))) for _ in range(300)}
    paths = sorted(paths, key=hash)
    for i in range(0, len(paths), 50):
        trie.insert([(p, list(range(len(p) // 16 + 1)), 1, 1, "") for p in paths[i : i + 50]])
    assert all(trie.nodes[node.handle] is node for node in trie.nodes.values())
    for path in [*paths, digest(0, 1, 2), digest(3)]:
        on_path = [n for n in trie.nodes.values() if path.startswith(n.path[: 16 * n.depth])]
        assert trie.locate(path) is max(on_path, key=lambda n: n.depth, default=trie.root)
