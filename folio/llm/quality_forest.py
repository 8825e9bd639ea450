"""Quality rules on documents, completed by an isolation forest on their statistics.

Two fixed rules reject documents that are very short or mostly repeated. Every
other document is judged by how easily random splits set its rule statistics
apart from those of sound documents: the shorter its mean path through the
forest, the odder it is. The threshold comes from labelled documents.

The forest is fitted on at most ``max_labelled`` labelled documents, chosen by a
hash of their id, so the model has the same size whatever the corpus; each tree
sees ``tree_rows`` of them. Statistics and verdicts cover every document whole.

A null text has no words and fails the length rule. Rows are judged one by one,
so repeated rows get equal verdicts and null ids are kept as they are. Without
labelled documents of both kinds there is nothing to calibrate on, and only the
fixed rules apply.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import covered, slices, split_words, texts_of, window_keys

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
OTHER = ("n_upper", "n_letters", "n_marks", "n_same_next", "n_lines")

_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), range(97, 123))
_MARK = np.isin(np.arange(256), [c for c in range(33, 127) if not chr(c).isalnum()])


def repeated_words(words) -> np.ndarray:
    """Which words lie in a window of words found twice or more in their own text."""
    n = len(words.key)
    keys = window_keys(words.key, REPEAT_WINDOW)
    inside = np.flatnonzero(words.text[: len(keys)] == words.text[REPEAT_WINDOW - 1 :][: len(keys)])
    keys = keys[inside] + words.text[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(n, bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return covered(inside[twice[at] == keys], REPEAT_WINDOW, n)


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines), len(lines) - len(set(lines))


def statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    words = split_words(texts)
    characters = np.concatenate([[0], np.cumsum(_CHARACTER[words.data])])
    same = np.zeros(len(words.key), bool)
    same[1:] = (words.key[1:] == words.key[:-1]) & (words.text[1:] == words.text[:-1])
    lines = np.array([repeated_lines(t) for t in texts], dtype=np.int64).reshape(-1, 2)
    return {
        "n_words": np.diff(words.first),
        "word_chars": words.per_text_words(characters[words.end] - characters[words.start]),
        "n_symbols": words.per_text(_SYMBOL[words.data]),
        "n_dup_lines": lines[:, 1],
        "n_repeat_words": words.per_text_words(repeated_words(words).astype(np.int64)),
        "n_upper": words.per_text(_UPPER[words.data]),
        "n_letters": words.per_text(_LETTER[words.data]),
        "n_marks": words.per_text(_MARK[words.data]),
        "n_same_next": words.per_text_words(same.astype(np.int64)),
        "n_lines": lines[:, 0],
    }


def fails_rules(s: dict[str, np.ndarray]) -> np.ndarray:
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])


def features(s: dict[str, np.ndarray]) -> np.ndarray:
    """Shares that do not depend on a document's length; one row per document.

    Repeats are left to the fixed rule: a heading printed twice is rare but sound. A few
    added words keep one odd word from marking a short document.
    """
    words = s["n_words"] + 50.0
    return np.column_stack(
        [
            np.minimum(s["n_symbols"] / words, 2),
            s["n_same_next"] / words,
            np.minimum(s["n_marks"] / words, 4),
            s["n_upper"] / (s["n_letters"] + 250.0),
            np.minimum((s["word_chars"] + 250.0) / words, 30),
        ]
    )


def expected_depth(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search in a binary tree of n rows."""
    n = np.asarray(n, dtype=float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), n == 2)


@dataclass
class Forest:
    """Trees stored as complete binary arrays, so that all rows go down at once."""

    column: np.ndarray
    split: np.ndarray
    depth: np.ndarray  # path length of a row that ends in this node
    levels: int
    threshold: float = field(default=-np.inf)

    def path_length(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for column, split, depth in zip(self.column, self.split, self.depth):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.levels):
                node = 2 * node + 1 + (x[rows, column[node]] >= split[node])
            total += depth[node]
        return total / max(len(self.column), 1)


def grow_forest(x: np.ndarray, trees: int, tree_rows: int, seed: int) -> Forest:
    random = np.random.default_rng(seed)
    tree_rows = min(tree_rows, len(x))
    levels = max(1, int(np.ceil(np.log2(max(tree_rows, 2)))))
    size = 2 ** (levels + 1) - 1
    column, split, depth = np.zeros((trees, size), int), np.full((trees, size), np.inf), np.zeros((trees, size))
    for t in range(trees):
        rows = {0: x[random.choice(len(x), tree_rows, replace=False)]}
        for node in range(size):
            at, level = rows.pop(node, None), int(np.log2(node + 1))
            if at is None:  # below a leaf: the leaf's path length holds
                depth[t, node] = depth[t, (node - 1) // 2]
                continue
            depth[t, node] = level + expected_depth(len(at))
            wide = np.flatnonzero(at.min(0) < at.max(0)) if len(at) > 1 else []
            if level < levels and len(wide):
                c = random.choice(wide)
                s = random.uniform(at[:, c].min(), at[:, c].max())
                right = at[:, c] >= s
                column[t, node], split[t, node] = c, s
                rows[2 * node + 1], rows[2 * node + 2] = at[~right], at[right]
    return Forest(column, split, depth, levels)


def calibrate(path: np.ndarray, good: np.ndarray, max_good_rejected: float) -> float:
    """The path length that separates the labelled kinds best: most low-quality documents
    below it for each sound one, with at most ``max_good_rejected`` of the sound ones."""
    if not good.any() or good.all():
        return -np.inf
    edges = np.unique(path)
    edges = np.concatenate([[edges[0]], (edges[1:] + edges[:-1]) / 2])
    lost = np.searchsorted(np.sort(path[good]), edges) / good.sum()
    found = np.searchsorted(np.sort(path[~good]), edges) / (~good).sum()
    gain = np.where(lost <= max_good_rejected, found - 5 * lost, -1.0)
    return float(edges[np.argmax(gain)])


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    trees: int = 100,
    tree_rows: int = 256,
    max_good_rejected: float = 0.01,
    seed: int = 7,
) -> Forest | None:
    """Fit the forest on sound labelled documents and calibrate its threshold on all labelled ones."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            s = statistics(texts_of(part["text"]))
            yield pa.record_batch(
                [part["quality"].cast(pa.int64()), pa.array(fails_rules(s)), pa.array(list(features(s)))],
                names=["quality", "failed", "x"],
            )

    rows = texts.mapInArrow(measure, "quality long, failed boolean, x array<double>").where("not failed").toPandas()
    good = rows["quality"].to_numpy() > 0
    if not good.any() or good.all():
        return None
    x = np.array(rows["x"].tolist())
    order = np.lexsort(x.T)  # the rows arrive in no fixed order
    x, good = x[order], good[order]
    forest = grow_forest(x[good], trees, tree_rows, seed)
    forest.threshold = calibrate(forest.path_length(x), good, max_good_rejected)
    return forest


def judge(documents: DataFrame, forest: Forest | None, keep: Callable[[str], bool] = lambda c: True) -> DataFrame:
    """Add the rule statistics, ``base_failed`` and ``kept`` to every document.

    ``keep`` chooses which of the documents' own columns the result carries. Columns
    that have the name of a statistic are replaced by it.
    """
    added = [*COUNTS, "base_failed", "path_length", "kept"]
    own = [c for c in documents.columns if keep(c) and c.lower() not in added]
    carried = documents.select(*[F.col(f"`{c}`") for c in own], F.col("text").alias("judged text"))
    broadcast = documents.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast.value
        for part in slices(batches, "judged text"):
            s = statistics(texts_of(part.column(part.num_columns - 1)))
            failed = fails_rules(s)
            path = model.path_length(features(s)) if model else np.full(len(failed), np.inf)
            kept = ~failed & (path >= (model.threshold if model else -np.inf))
            new = [*(pa.array(s[c], pa.int64()) for c in COUNTS), pa.array(failed), pa.array(path), pa.array(kept)]
            yield pa.record_batch([*part.columns[:-1], *new], names=[*own, *added])

    schema = carried.select(*[F.col(f"`{c}`") for c in own]).schema
    for c, kind in [*((c, "long") for c in COUNTS), ("base_failed", "boolean"), ("path_length", "double"), ("kept", "boolean")]:
        schema = schema.add(c, kind)
    return carried.mapInArrow(run, schema)


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass both the fixed rules and the forest, with their own columns."""
    judged = judge(documents.withColumn("kept document", F.struct(*[F.col(f"`{c}`") for c in documents.columns])),
                   fit(documents, labels), lambda c: c == "kept document")
    return judged.where("kept").select("`kept document`.*")
