"""Finding benchmark passages in documents by Wu-Manber search over words.

Benchmark items are cut into windows of consecutive words, and every place where a
document holds a window is found. The search looks at the pair of words where a
window that starts here would end. If no window holds that pair, it moves on by
almost a whole window; if some do, by the distance to the nearest such place. Only
pairs that end a window lead to a bucket of windows, which are compared word by word.

A text is lower-cased (A-Z) and split into runs of digits, letters and non-ASCII
characters. An item with fewer words than a window is one shorter window; one without
words is never found. Null texts have no words. Documents are searched whole and one by
one, in a single pass without a shuffle. Windows are sent to the tasks in blocks of at
most ``block_windows``; a larger benchmark takes more blocks, each searched in turn
with the documents' results stored in between, so no limit on its size is built in. Items without
an id are searched for like others, but not listed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import slices, texts_of
from folio.session import ensure_checkpoint_dir

WINDOW = 10

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def search_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class WindowSearch:
    """Search for windows of one length."""

    def __init__(self, windows: dict[tuple, set], size: int):
        self.size, self.block = size, min(2, size)
        self.shift: dict = {}
        self.buckets: dict = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, size + 1):
                pair = window[end - self.block : end]
                self.shift[pair] = min(self.shift.get(pair, size), size - end)
            self.buckets[window[-self.block :]].append((window, items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Where a window starts, and the items that have it."""
        size, get, buckets = self.size, self.shift.get, self.buckets
        n, skip, at = len(words), size - self.block + 1, size
        if self.block == 1:
            for i, word in enumerate(words):
                for _, items in buckets.get((word,), ()):
                    yield i, items
            return
        while at <= n:
            step = get((words[at - 2], words[at - 1]), skip)
            if step:
                at += step
                continue
            start = at - size
            here = tuple(words[start:at])
            for window, items in buckets[here[-2:]]:
                if window == here:
                    yield start, items
            at += 1


def build_searches(items: Iterable[tuple[object, bytes]], size: int = WINDOW) -> list[WindowSearch]:
    by_size: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = search_words(text)
        length = min(size, len(words))
        for i in range(len(words) - length + 1 if length else 0):
            by_size[length][tuple(words[i : i + length])].add(item)
    return [WindowSearch(dict(w), k) for k, w in sorted(by_size.items())]


def _blocks(benchmark: DataFrame, size: int, block_windows: int) -> Iterator[list[tuple[str, bytes]]]:
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if row.text:
            text = row.text.encode()
            block.append((row.item_id, text))
            held += max(1, len(search_words(text)) - size + 1)
            if held >= block_windows:
                yield block
                block, held = [], 0
    yield block  # the last one, even if empty, so that every document is searched


def find_overlap(
    documents: DataFrame, benchmark: DataFrame, size: int = WINDOW, block_windows: int = 500_000
) -> DataFrame:
    """Add what was found to every document; columns with these names are replaced.

    ``n_words``; ``hit_places``, the places of words inside a window found, and their number
    ``n_hit``; ``items``, the ids of the items found, sorted as strings; ``contaminated``.
    """
    added = ["n_words", "hit_places", "items", "n_hit", "contaminated"]
    own = [c for c in documents.columns if c.lower() not in added]
    rows = documents.select(
        *[F.col(f"`{c}`") for c in own],
        F.col("text").alias("searched text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hit_places"),
        F.array().cast("array<string>").alias("items"),
    )
    for n, block in enumerate(_blocks(benchmark, size, block_windows)):
        if n:  # store what earlier blocks gave, so that one block's windows are in memory at a time
            ensure_checkpoint_dir(documents.sparkSession)
            rows = rows.checkpoint()
            searches.unpersist()
        searches = documents.sparkSession.sparkContext.broadcast(build_searches(block, size))

        def search(batches: Iterator[pa.RecordBatch], searches=searches) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "searched text"):
                *_, texts, _, places, items = part.columns
                n_words, hits, found = [], [], []
                for text, old, names in zip(texts_of(texts), places.to_pylist(), items.to_pylist()):
                    words, hit, names = search_words(text), set(old), set(names)
                    for s in searches.value:
                        for start, of in s.find(words):
                            hit.update(range(start, start + s.size))
                            names |= of - {None}
                    n_words.append(len(words))
                    hits.append(sorted(hit))
                    found.append(sorted(names))
                new = [pa.array(n_words, pa.int64()), pa.array(hits, places.type), pa.array(found, items.type)]
                yield pa.record_batch([*part.columns[:-3], *new], names=part.schema.names)

        rows = rows.mapInArrow(search, rows.schema)
    n_hit = F.size("hit_places").cast("long")
    return rows.drop("searched text").withColumns({"n_hit": n_hit, "contaminated": n_hit > 0})


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window."""
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), "text")
    return find_overlap(packed, benchmark).where("not contaminated").select("document.*")
