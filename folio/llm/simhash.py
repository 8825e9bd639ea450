"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Every text gets a 64-bit fingerprint: each bit is the majority among the hashes of its
word shingles. Two documents are linked if their fingerprints differ in at most
``radius`` bits, and linked documents form a group through any chain of links.

Links are found exactly. Fingerprints that differ in at most r bits agree on at least
two of r + 2 bit blocks, so only fingerprints with two equal blocks are compared. Those
sharing a pair of blocks are ordered by bit count and cut into tiles, and tile pairs are
compared with exclusive-or and bit counts unless their bit counts already differ by more
than the radius. Each distinct fingerprint takes part once, however many documents have
it, and a block pair shared by very many fingerprints is spread over several tasks.

A text of fewer words than a shingle is one shingle; a text without words, or a null
one, has fingerprint zero and is linked like any other. Documents whose id is null are
grouped too, but never name a group unless it holds nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.words import slices, texts_of
from folio.operators.graph import component_labels
from folio.session import ensure_checkpoint_dir

SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    start = [0]
    for word in words:
        start.append(start[-1] + len(word) + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(start, start[size:])], dtype=np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(documents: DataFrame, carry: list[str], shingle: int = 4) -> DataFrame:
    """The columns named in ``carry`` and ``fingerprint``, a signed 64-bit number."""
    rows = documents.select(*[F.col(f"`{c}`") for c in carry], F.col("text").alias("hashed text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "hashed text"):
            prints = np.array([fingerprint(t, shingle) for t in texts_of(part.columns[-1])], dtype=np.uint64)
            yield pa.record_batch([*part.columns[:-1], pa.array(prints.view(np.int64))], names=[*carry, "fingerprint"])

    return rows.mapInArrow(run, rows.drop("hashed text").schema.add("fingerprint", "long"))


def block_pairs(fingerprint: Column, radius: int) -> Column:
    """One key for every pair of bit blocks, with the values of both."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int)
    blocks = [
        F.shiftrightunsigned(fingerprint, int(a)).bitwiseAND((1 << int(b - a)) - 1) for a, b in zip(edges, edges[1:])
    ]
    return F.array(
        *[
            F.shiftleft(blocks[i], 32) + F.shiftleft(F.lit(n).cast("long"), 56) + blocks[j]
            for n, (i, j) in enumerate(combinations(range(radius + 2), 2))
        ]
    )


def link_tile_group(prints: np.ndarray, radius: int, tile: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """All pairs within the radius among distinct fingerprints, as a forest: each one that is
    linked to an earlier one points to the first that it reaches."""
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    ones = np.bitwise_count(prints).astype(int)
    root = np.arange(len(prints))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a in range(0, len(prints), tile):
        left = prints[a : a + tile]
        for b in range(a, len(prints), tile):
            if ones[b] - ones[min(a + tile, len(prints)) - 1] > radius:
                break  # later tiles have even more bits set
            near = np.bitwise_count(left[:, None] ^ prints[None, b : b + tile]) <= radius
            # One link for each column at a time, until all that remain are within joined sets.
            while (apart := near & (root[a : a + tile, None] != root[None, b : b + tile])).any():
                columns = np.flatnonzero(apart.any(0))
                for i, j in zip(apart[:, columns].argmax(0).tolist(), columns.tolist()):
                    i, j = find(a + i), find(b + j)
                    root[max(i, j)] = min(i, j)
                while (root[root] != root).any():
                    root[:] = root[root]
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def links(prints: DataFrame, radius: int = 4, group_rows: int = 4096) -> DataFrame:
    """Links ``u``, ``v`` that connect the distinct fingerprints in ``prints`` just as all pairs
    within the radius would."""
    keyed = prints.select("fingerprint", F.explode(block_pairs(F.col("fingerprint"), radius)).alias("blocks"))
    large = keyed.groupBy("blocks").count().where(F.col("count") > group_rows)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / group_rows).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    spread = (
        keyed.join(large, "blocks", "left")
        .select("blocks", "fingerprint", parts.alias("parts"))
        .select("blocks", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("blocks", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "fingerprint")
    )
    group = ["blocks", "a", "b"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4
        for batch in chain(batches, [None]):
            rows = held if batch is None else [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            new = np.any([c[1:] != c[:-1] for c in rows[:3]], axis=0)
            edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(rows[0])] if batch is None else []]).astype(int)
            held = [c[edges[-1] :] for c in rows]  # the last group may go on in the next batch
            size = np.diff(edges)
            found = [link_tile_group(rows[3][edges[i] : edges[i + 1]].view(np.uint64), radius) for i in np.flatnonzero(size > 1)]
            if found:
                u, v = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.record_batch([pa.array(u), pa.array(v)], names=["u", "v"])

    return spread.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "u long, v long").distinct()


def _labelled(documents: DataFrame, carry: list[str], shingle: int, radius: int) -> DataFrame:
    """The columns in ``carry``, ``fingerprint``, ``component_id`` and ``group label``, a fingerprint
    that every group has to itself, with or without ids."""
    ensure_checkpoint_dir(documents.sparkSession)
    rows = add_fingerprints(documents, carry, shingle).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    label = component_labels(links(prints, radius)).withColumnRenamed("v", "fingerprint")
    labelled = prints.join(label, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group label")
    )
    names = labelled.groupBy("group label").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(names, "group label").select("fingerprint", "component_id", "group label").checkpoint()
    return rows.join(groups, "fingerprint").select(*carry, "fingerprint", "component_id", "group label")


def near_duplicate_groups(documents: DataFrame, carry: list[str], shingle: int = 4, radius: int = 4) -> DataFrame:
    """The columns in ``carry`` (``doc_id`` among them), ``fingerprint`` and ``component_id``, the
    smallest id in the document's group."""
    return _labelled(documents, carry, shingle, radius).drop("group label")


def one_of_each_group(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The document with the smallest id of every group, whole, or any one if the group has no ids.

    Groups are told apart by their texts, so unrelated documents all stay, even if they lack an
    id or share one. Of rows that repeat an id and its text one stays."""
    named = documents.withColumn("text key", F.xxhash64("text"))
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text key")).alias("first")
    stay = _labelled(named, ["doc_id", "text key"], shingle, radius).groupBy("group label").agg(first).select("first.*")
    same = [named[c].eqNullSafe(stay[c]) for c in ("doc_id", "text key")]
    return named.join(stay, same[0] & same[1], "left_semi").dropDuplicates(["doc_id", "text key"]).select(*[F.col(f"`{c}`") for c in documents.columns])
