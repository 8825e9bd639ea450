"""Removing passages that an earlier document already has.

A passage is repeated if one of its windows of ``size`` consecutive words also starts in
a document with a smaller id; every word covered by such a window goes. Windows are
judged on the texts as they came.

A count-min sketch spares most windows the exact comparison. Every window has an anchor,
the run of ``ANCHOR`` words in it with the smallest hash, and equal windows have equal
anchors. Tasks count in how many documents each anchor occurs, in cells of a sketch, and
the merged cells never count too little. In the second pass only windows whose anchor
seems to occur in two documents are grouped, by a 96-bit hash of their words, so no
repeat is lost. The sketch has about as many cells as there are anchors, up to a size that fits
into a task, as one bit for each is sent there; a corpus that overfills it has more windows
compared, with equal results.

Texts that are null have no words. Documents without an id are kept whole and remove
nothing from others. Rows that share an id count as one document, each with its own text.

Texts without a repeat are cut where they are read. The others, found again by one bit for
each hashed id, are the only ones to be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import Words, mix, slices, split_words, texts_of, window_keys
from folio.session import ensure_checkpoint_dir

SIZE = 50
ANCHOR = 10
BYTES_PER_CELL = 30
MOST_CELL_BITS = 28  # 64 MB for each task
FLAG_BITS = 25
SLICE_BYTES = 1 << 20  # of text worked on at once; its windows take a hundred times as much
MOST_BROADCAST = 500_000  # rows of three numbers
MOST_WORDS = 1 << 30  # in one text
ROWS = 2
BITMAP = 32768  # bits in one bitmap of Spark's bitmap functions


def windows_and_anchors(words: Words, size: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window that lies in one text starts, and the hash of its anchor."""
    n = len(words.key) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, reach, need = window_keys(words.key, anchor), 1, size - anchor + 1
    while reach < need:  # the smallest of `need` neighbours, doubling the reach
        step = min(reach, need - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    start = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return start, least[start]


def cells(anchors: np.ndarray, bits: int) -> np.ndarray:
    """The cell of every anchor in each row of the sketch; rows follow one another."""
    width = np.uint64((1 << bits) - 1)
    return np.stack([(mix(anchors + np.uint64(r)) & width) + np.uint64(r << bits) for r in range(ROWS)])


def seen_twice(documents: DataFrame, size: int, anchor: int, bits: int) -> np.ndarray:
    """One bit for every cell of the merged sketch: is its count two or more?"""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            words = split_words(texts_of(part["text"]))
            start, least = windows_and_anchors(words, size, anchor)
            change = np.flatnonzero(np.diff(least, prepend=least[:1] + np.uint64(1)) | np.diff(words.text[start], prepend=-1).astype(np.uint64))
            once = np.unique(np.stack([words.text[start[change]].astype(np.uint64), least[change]]), axis=1)[1]
            cell, count = np.unique(cells(once, bits), return_counts=True)
            yield pa.record_batch([pa.array(cell.astype(np.int64)), pa.array(np.minimum(count, 2))], names=["cell", "n"])

    full = documents.mapInArrow(sketch, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    return bitmap(full.select("cell"), ROWS << bits)


def bitmap(cells: DataFrame, n: int) -> np.ndarray:
    """The numbers in column ``cell``, each below n, as the set bits of n."""
    maps = (
        cells.groupBy(F.expr(f"cell div {BITMAP}").alias("bucket"))
        .agg(F.expr(f"bitmap_construct_agg(cell % {BITMAP})").alias("bits"))
        .collect()  # at most n bits
    )
    out = np.zeros(-(-n // BITMAP) * BITMAP // 8, np.uint8)
    for bucket, found in maps:
        out[bucket * BITMAP // 8 :][: BITMAP // 8] = np.frombuffer(found, np.uint8)
    return out


def is_set(bits: np.ndarray, cell: np.ndarray) -> np.ndarray:
    cell = cell.astype(np.uint64)
    return (bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 > 0


def repeated_runs(documents: DataFrame, size: int = SIZE, anchor: int = ANCHOR, bits: int | None = None, hot_rows: int = 10_000) -> DataFrame:
    """``doc_id`` and ``runs`` of all windows that also start in a document with a smaller id.

    A run is two numbers, the first and last place of consecutive windows. Places carry a tag of
    the text they belong to in their upper 34 bits, as several texts may share an id. Windows that
    occur more than ``hot_rows`` times are spread over several tasks.
    """
    known = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    if bits is None:  # about as many cells as there are anchors, or what fits into a task
        size_of_texts = known.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        bits = int(np.clip(np.ceil(np.log2(size_of_texts / BYTES_PER_CELL)), 15, MOST_CELL_BITS))
    twice = documents.sparkSession.sparkContext.broadcast(seen_twice(known, size, anchor, bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            words = split_words(texts_of(part["text"]))
            start, least = windows_and_anchors(words, size, anchor)
            often = np.all(is_set(twice.value, cells(least, bits)), axis=0)
            start, text = start[often], words.text[start[often]]
            yield pa.record_batch(
                [
                    part["doc_id"].take(pa.array(text)),
                    pa.array(start - words.first[text] + text_tags(part["tag"])[text]),
                    pa.array(window_keys(words.key, size)[start].view(np.int64)),
                    pa.array(window_keys(mix(words.key), size)[start].astype(np.uint32).view(np.int32)),
                ],
                names=["doc_id", "place", "a", "b"],
            )

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = []
            for places in batch["places"]:
                at = np.sort(places.values.to_numpy())
                gap = np.flatnonzero(np.diff(at) > 1)
                runs.append(np.stack([at[np.append(0, gap + 1)], at[np.append(gap, -1)]], axis=1).ravel())
            yield pa.record_batch([batch["doc_id"], pa.array(runs, pa.list_(pa.int64()))], names=["doc_id", "runs"])

    kind = known.schema["doc_id"].dataType.simpleString()
    found = known.withColumn("tag", F.xxhash64("text")).mapInArrow(candidates, f"doc_id {kind}, place long, a long, b int")
    parts = F.ceil(F.count("*") / hot_rows).alias("parts")
    first = found.groupBy("a", "b").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), parts)
    first = first.where("first_id < last_id").select("a", "b", "first_id", "parts").checkpoint()
    hot = first.where("parts > 1").select("a", "b", "parts")
    if hot.count() <= MOST_BROADCAST:
        hot = F.broadcast(hot)
    part = F.pmod(F.xxhash64("doc_id", "place"), F.coalesce("parts", F.lit(1)))
    with_part = lambda part: (F.col("b") + F.shiftleft(part, 32)).alias("b")  # the hash takes the lower 32 bits
    found = found.join(hot, ["a", "b"], "left").select("a", with_part(part), "doc_id", "place")
    first = first.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select("a", with_part(F.col("part")), "first_id")
    later = found.join(first, ["a", "b"]).where("first_id < doc_id")
    places = later.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    return places.mapInArrow(join_runs, f"doc_id {kind}, runs array<bigint>")


def text_tags(hashes: pa.Array) -> np.ndarray:
    return hashes.to_numpy() & -MOST_WORDS


def remove_repeated(documents: DataFrame, size: int = SIZE, **sketch) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by one space,
    to every document; columns with these names are replaced."""
    ensure_checkpoint_dir(documents.sparkSession)
    added = ["n_words", "n_removed", "kept_text"]
    own = [c for c in documents.columns if c.lower() not in added]
    runs = repeated_runs(documents, size, **sketch).checkpoint()
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FLAG_BITS))
    with_runs = documents.sparkSession.sparkContext.broadcast(bitmap(runs.select(cell.alias("cell")), 1 << FLAG_BITS))

    @F.pandas_udf("boolean")
    def may_have_runs(cells: pd.Series) -> pd.Series:
        return pd.Series(is_set(with_runs.value, cells.to_numpy()))

    whole = F.struct(F.lit(0).alias("no column"), *[F.col(f"`{c}`") for c in own]).alias("own")
    rows = documents.select(whole, F.col("doc_id"), F.xxhash64("text").alias("tag"), may_have_runs(cell).alias("some"), "text")
    shuffled = rows.where("some").join(runs, "doc_id", "left")
    rows = shuffled.unionByName(rows.where("NOT some").withColumn("runs", F.lit(None).cast("array<bigint>"))).select("own", "text", "tag", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            n_words, n_removed, kept = [], [], []
            whole, texts, tags, runs = part.columns
            for text, tag, at in zip(texts_of(texts), text_tags(tags), runs):
                words = text.split()
                n_words.append(len(words))
                if at.is_valid:
                    gone = np.zeros(len(words), bool)
                    for a, b in at.values.to_numpy().reshape(-1, 2) - tag:
                        if 0 <= a < len(words):
                            gone[a : b + size] = True
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            new = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.record_batch([whole, *new], names=["own", *added])

    schema = rows.select("own").schema
    done = rows.mapInArrow(cut, schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string"))
    return done.select(*[F.col(f"own.`{c}`").alias(c) for c in own], *added)
