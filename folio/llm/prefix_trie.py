"""Finding what conversations have in common from their first turn on.

Conversations are sequences of turns (role and text). Every distinct beginning is a node:
the root stands for no turns at all, and a node's children continue it by one turn each.
For every node the result tells how many conversations begin that way, and how much text
need not be processed again if each beginning is handled once.

Each turn is hashed together with all turns before it, so one 16-byte digest stands for a
whole beginning, and a conversation is a path of digests. Equal conversations are first
combined to one path. Paths are then dealt out by range, so that each task gets a share of
the tree that hangs together and no common first turn can overfill one. A task keeps its
share in a Z-fast trie: only nodes where paths part or end are stored, in a hash table under
the digest at the two-fattest depth of the edge above them, the one depth there that is
divisible by the highest power of two. Where a new path leaves the trie is then found by a
binary search over depths. Paths are inserted batch by batch, and at the end every edge is
expanded to the nodes along it.

Only nodes on the border between two shares are in several tasks; their counts are added up.
A null role or text counts as empty. A conversation without turns belongs to the root alone.
An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import ensure_checkpoint_dir

DIGEST = 16
ID_RANGE_BITS = 16


def turn_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, the digests of all its beginnings in a row as ``path``, and the code points of
    text up to each turn as ``chars``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, chars = [], []
            for turns in batch["turns"].to_pylist():
                digest, path, total = b"", [], [0]
                for turn in turns or ():
                    role, text = ((turn or {}).get(k) or "" for k in ("role", "text"))
                    said = role.encode()
                    digest = hashlib.blake2b(b"%b%d %b%b" % (digest, len(said), said, text.encode()), digest_size=DIGEST).digest()
                    path.append(digest)
                    total.append(total[-1] + len(text))
                paths.append(b"".join(path))
                chars.append(total)
            yield pa.record_batch([batch["conv_id"], pa.array(paths, pa.binary()), pa.array(chars, pa.list_(pa.int64()))], names=["conv_id", "path", "chars"])

    return conversations.select("conv_id", "turns").mapInArrow(run, "conv_id long, path binary, chars array<long>")


def distinct_paths(paths: DataFrame) -> DataFrame:
    """One row for each path, with ``n`` conversations, the smallest ``conv_id`` and the digest of
    all their ids. Ids are joined within short ranges first, so no task holds those of a path at once."""
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    parts = paths.groupBy(F.sha2("path", 256).alias("key"), F.shiftright("conv_id", ID_RANGE_BITS).alias("range")).agg(
        ids, F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("path").alias("path"), F.first("chars").alias("chars")
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = row = digest = None
        for batch in batches:
            done = []
            for part in batch.to_pylist():
                if part["key"] != key:
                    if row:
                        done.append({**row, "ends_sha256": digest.hexdigest()})
                    key, row, digest = part["key"], {c: part[c] for c in names[:-1]}, hashlib.sha256(part["ids"].encode())
                else:
                    row["n"] += part["n"]
                    digest.update(b"," + part["ids"].encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if row:
            yield pa.RecordBatch.from_pylist([{**row, "ends_sha256": digest.hexdigest()}], schema)

    kinds = {"path": pa.binary(), "chars": pa.list_(pa.int64()), "n": pa.int64(), "conv_id": pa.int64(), "ends_sha256": pa.string()}
    names, schema = list(kinds), pa.schema(kinds)
    return parts.repartition("key").sortWithinPartitions("key", "range").mapInArrow(join, "path binary, chars array<long>, n long, conv_id long, ends_sha256 string")


def shared_depth(a: bytes, b: bytes, low: int = 0) -> int:
    """How many turns two paths share, at least ``low``: digests agree up to there and never after."""
    high = min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if digest_at(a, middle) == digest_at(b, middle) else (low, middle - 1)
    return low


def digest_at(path: bytes, depth: int) -> bytes:
    return path[DIGEST * (depth - 1) : DIGEST * depth]


def two_fattest(above: int, depth: int) -> int:
    """The number in ``above + 1 .. depth`` that is divisible by the highest power of two."""
    return depth & -1 << (above ^ depth).bit_length() - 1


@dataclass(eq=False)
class Node:
    path: bytes  # of any conversation through this node
    chars: list[int]
    depth: int
    above: int  # depth of the parent
    children: dict[bytes, Node] = field(default_factory=dict)  # by the digest of the next turn
    ending: tuple | None = None  # n, conv_id and ends_sha256 of conversations that end here
    n: int = 0  # conversations through this node, and the smallest of their ids
    conv_id: int | None = None

    @property
    def handle(self) -> bytes:
        return digest_at(self.path, two_fattest(self.above, self.depth))


class ZFastTrie:
    def __init__(self) -> None:
        self.root = Node(b"", [0], 0, 0)
        self.nodes: dict[bytes, Node] = {}

    def locate(self, path: bytes) -> Node:
        """The deepest node that lies on a path, by binary search over the depths."""
        node, low, high = self.root, 0, len(path) // DIGEST
        while low < high:
            depth = two_fattest(low, high)
            found = self.nodes.get(digest_at(path, depth))
            if found is None:
                high = depth - 1
            elif found.depth * DIGEST <= len(path) and digest_at(found.path, found.depth) == digest_at(path, found.depth):
                node, low = found, found.depth
            else:
                high = found.above  # the path leaves the trie on the edge above this node
        return node

    def insert(self, paths: list[tuple]) -> None:
        """Add a batch of paths, each with chars, n, conv_id and ends_sha256."""
        exits = [self.locate(path) for path, *_ in paths]
        for node, (path, chars, *ending) in zip(exits, paths):
            depth = len(path) // DIGEST
            while node.depth < depth:  # paths of the same batch may have added nodes below
                step = digest_at(path, node.depth + 1)
                child = node.children.get(step)
                if child is None:
                    child = node.children[step] = Node(path, chars, depth, node.depth)
                    self.nodes[child.handle] = child
                shared = shared_depth(child.path[: DIGEST * child.depth], path, node.depth + 1)
                if shared < child.depth:  # the edge is cut in two
                    del self.nodes[child.handle]
                    middle = node.children[step] = Node(path, chars, shared, node.depth, {digest_at(child.path, shared + 1): child})
                    child.above = shared
                    self.nodes[child.handle], self.nodes[middle.handle] = child, middle
                    child = middle
                node = child
            node.ending = tuple(ending)


NODE_FIELDS = {
    "node": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
    "on_border": pa.bool_(), "below_border": pa.bool_(),
}


def expand(trie: ZFastTrie, first: bytes, last: bytes, before: int, after: int) -> Iterator[tuple]:
    """Values of ``NODE_FIELDS`` for every node along the edges of a trie.

    ``first`` and ``last`` are its outermost paths. Their first ``before`` and ``after`` turns are
    shared with the tries on either side, -1 where there is none. What belongs to a node on
    such a border is counted in the earlier trie alone, so that the counts of all tries add up.
    """
    order = [trie.root]
    for node in order:
        order += node.children.values()
    for node in reversed(order):
        n, least, _ = node.ending or (0, None, None)
        ids = [c.conv_id for c in node.children.values()]
        node.conv_id = min(ids if least is None else [*ids, least], default=None)
        node.n = n + sum(c.n for c in node.children.values())
    sums: dict[Node, tuple] = {}
    parents = {child: node for node in order for child in node.children.values()}
    for node in reversed(order):
        path = node.path[: DIGEST * node.depth]
        earlier = min(before, shared_depth(path, first))  # up to this depth, nodes are in an earlier trie
        border = max(earlier, min(after, shared_depth(path, last)))
        n, _, ends = node.ending or (0, None, None)
        goes_on = after == node.depth and path == last
        chars, once, leaves, children = n * node.chars[node.depth], 0, int(not node.children and not goes_on), 0
        for child in node.children.values():
            more = sums.pop(child)
            chars, once, leaves, children = chars + more[0], once + more[1], leaves + more[2], children + more[3]
        for depth in range(node.depth, node.above if node.depth else -1, -1):
            up = node.chars[max(depth - 1, 0)]
            once += (node.chars[depth] - up) * (depth > earlier)
            parent = node if depth - 1 > node.above else parents.get(node)
            yield (
                digest_at(path, depth) if depth else b"", digest_at(path, depth - 1) if depth > 1 else b"", depth,
                node.conv_id, parent and parent.conv_id, node.n, children, leaves, chars - node.n * up - once, ends,
                depth <= border, 0 < depth <= border + 1,
            )
            ends, children = None, int(depth > earlier)
        sums[node] = chars, once, leaves, children


def common_turns(dealt: DataFrame) -> dict[int, tuple[int, int]]:
    """For each share of the paths, how many turns of its first and last path the shares before and
    after it have too; -1 where there is none."""
    outer = dealt.groupBy("share").agg(F.min("path").alias("first"), F.max("path").alias("last"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, last, before = None, b"", -1
        for row in (r for b in batches for r in [*b.to_pylist()]):
            meet = -1 if share is None else shared_depth(last, row["first"])
            if share is not None:
                yield pa.record_batch([[share], [before], [meet]], names=["share", "before", "after"])
            share, last, before = row["share"], row["last"], meet
        if share is not None:
            yield pa.record_batch([[share], [before], [-1]], names=["share", "before", "after"])

    found = outer.repartition(1).sortWithinPartitions("share").mapInArrow(compare, "share long, before long, after long")
    return {r.share: (r.before, r.after) for r in found.collect()}  # three numbers a share


def shared_beginnings(conversations: DataFrame, turns_per_task: int = 500_000) -> DataFrame:
    """Every distinct beginning of the conversations, given as ``conv_id`` and ``turns``, an array of
    ``role`` and ``text``.

    A node is named by the smallest ``conv_id`` that begins that way and its ``depth`` in turns.
    Further columns: ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``
    below it, ``saved_tokens``, the code points in its subtree that repeat an earlier
    conversation's, and ``ends_sha256``, the digest of the ids of conversations that end there.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    paths = distinct_paths(turn_paths(conversations)).checkpoint()
    n_turns = paths.agg(F.coalesce(F.sum(F.size("chars")), F.lit(0))).first()[0]
    dealt = paths.repartitionByRange(n_turns // turns_per_task + 1, "path").withColumn("share", F.spark_partition_id().cast("long")).checkpoint()
    common = common_turns(dealt)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, first, last, share = ZFastTrie(), None, b"", None
        for batch in batches:
            *columns, shares = (c.to_pylist() for c in batch.columns)
            if shares:
                trie.insert(list(zip(*columns)))
                first, last, share = min(columns[0] if first is None else [first, *columns[0]]), max(last, *columns[0]), shares[0]
        rows = iter(()) if share is None else expand(trie, first, last, *common[share])
        while some := list(islice(rows, 20_000)):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some), NODE_FIELDS.values())], names=list(NODE_FIELDS))

    kinds = {pa.binary(): "binary", pa.int64(): "long", pa.string(): "string", pa.bool_(): "boolean"}
    nodes = dealt.select("path", "chars", "n", "conv_id", "ends_sha256", "share").mapInArrow(grow, ", ".join(f"{n} {kinds[t]}" for n, t in NODE_FIELDS.items())).checkpoint()
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    border = nodes.where("on_border").groupBy("node", "parent", "depth", "below_border").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in counts], F.max("ends_sha256").alias("ends_sha256")
    )
    whole = nodes.where("NOT on_border").select(*border.columns).unionByName(border)
    above = border.select(F.col("node").alias("parent"), F.col("depth") + 1, F.col("conv_id").alias("border_conv_id"))
    named = whole.where("below_border").join(above.toDF("parent", "depth", "border_conv_id"), ["parent", "depth"], "left")
    named = named.withColumn("parent_conv_id", F.col("border_conv_id")).select(*whole.columns)
    return whole.where("NOT below_border").unionByName(named).select(
        "conv_id", "depth", "parent_conv_id", *counts, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
