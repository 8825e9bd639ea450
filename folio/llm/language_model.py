"""Scoring documents with a recurrent language model trained on the corpus itself.

Every word of the training documents is counted. The most frequent words are modelled by a
gated recurrent network; all others fall into a few classes by their spelling, whose
probability the network gives, and within a class they are as likely as their smoothed
count. So every text has a proper probability, words never seen before included. The sum
of smoothed word probabilities without any context is given as a base to compare with.

Texts are turned into word numbers once and stored, and the network learns from every training
document inside the tasks that read those. In each of several rounds all tasks start from the
same weights and learn from their share of the documents, and the mean of their weights, by
words read, starts the next round. Scores cover every document whole: the state is carried
along until the text ends. How many words the network tells apart follows from the share of
all occurrences that they are to make up, whatever the size of the corpus. The counts of the
``max_shared`` most frequent words go to every task; counts of rarer words meet the documents
that use them in a join.

Words are runs of bytes other than ASCII white space, A-Z in lower case, and each text has
one end after them. A null text has only its end. Held out from training are documents for
which ``held_out`` holds; a document without an id is trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.recurrent import Network
from folio.llm.sums import add_up
from folio.llm.words import SPACE, Words, slices, split_words, texts_of
from folio.session import ensure_checkpoint_dir

SHAPES = 8

_NOT_ASCII = np.arange(256) >= 128
_OTHER = np.array([c < 128 and not chr(c).isalpha() and not SPACE[c] for c in range(256)])
_FLAGS = (_NOT_ASCII + 2 * _OTHER).astype(np.uint8)


def spelling_class(words: Words) -> np.ndarray:
    """0 to 7: whether a word has non-ASCII letters, has digits or marks, and is long."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    flags = _FLAGS[words.data]
    return np.bitwise_or.reduceat(flags, words.start) + 4 * (words.end - words.start > 8)


def word_counts(documents: DataFrame, flush: int = 1_000_000) -> DataFrame:
    """``key``, ``shape`` and ``n`` of every distinct word; each task adds up what it has read."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, shapes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in slices(batches, "text"):
            words = split_words(texts_of(part["text"]), lower=True)
            new, at, n = np.unique(words.key, return_index=True, return_counts=True)
            both = np.concatenate([keys, new])
            order = np.argsort(both, kind="stable")
            first = np.flatnonzero(np.diff(both[order], prepend=both[order[:1]] + np.uint64(1)))
            keys = both[order[first]]
            shapes = np.concatenate([shapes, spelling_class(words)[at]])[order[first]]
            counts = np.add.reduceat(np.concatenate([counts, n])[order], first) if len(first) else counts
            if len(keys) > flush:
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(shapes), pa.array(counts)], names=names)
                keys, shapes, counts = keys[:0], shapes[:0], counts[:0]
        yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(shapes), pa.array(counts)], names=names)

    names = ["key", "shape", "n"]
    rows = documents.select("text").mapInArrow(count, "key long, shape long, n long")
    return rows.groupBy("key").agg(F.min("shape").alias("shape"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    keys: np.ndarray  # of the words whose counts every task has, sorted
    counts: np.ndarray
    number: np.ndarray  # a word's number in the network; spelling classes follow the words
    modelled: np.ndarray  # counts of the words that the network tells apart, the end of a text first
    rest: np.ndarray  # occurrences and distinct words of each spelling class without those

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's count, or -1 if it is not at hand, and its number in the network."""
        distinct, each = np.unique(words.key, return_inverse=True)  # few words make up most of a text
        at = np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)
        count, number = np.where(self.keys[at] == distinct, self.counts[at], -1)[each], self.number[at][each]
        return count, np.where(count >= 0, number, len(self.modelled) + spelling_class(words))


def _shared_from(counts: DataFrame, most: int) -> int:
    """The smallest count from which on there are at most ``most`` words."""
    step = F.floor(F.log2("n") * 8)
    sizes = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).orderBy(F.desc("step"))
    least, total = 1 << 62, 0
    for r in sizes.collect():  # a few hundred rows at most
        total += r.words
        if total > most:
            break
        least = r.least
    return least


def choose_words(counts: DataFrame, n_texts: int, modelled_share: float, max_shared: int) -> Vocabulary | None:
    """The most frequent words, which make up ``modelled_share`` of all occurrences, get numbers of
    their own. None if there are no words."""
    shared = counts.where(F.col("n") >= _shared_from(counts, max_shared)).toPandas().sort_values(["n", "key"], ascending=[False, True])
    if not len(shared):
        return None
    n, shape = shared["n"].to_numpy(), shared["shape"].to_numpy()
    sizes = np.zeros((SHAPES, 2))
    for r in counts.groupBy("shape").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("types")).collect():
        sizes[r["shape"]] = r.n, r.types
    top = min(int(np.searchsorted(np.cumsum(n), modelled_share * sizes[:, 0].sum())) + 1, len(n))
    number = np.where(np.arange(len(n)) < top, np.arange(len(n)) + 1, top + 1 + shape)
    np.subtract.at(sizes, shape[:top], np.stack([n[:top], np.ones(top)], axis=1))
    keys = shared["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Vocabulary(keys[order], n[order], number[order], np.concatenate([[n_texts], n[:top]]), sizes)


def read_words(column: pa.Array, kind: np.dtype) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def learn(numbered: DataFrame, network: Network, passes: int = 1, rounds: int = 6, rate: float = 0.3, piece: int = 350_000) -> tuple[Network, int]:
    """Train on every text in ``words``, numbers in which 0 stands before each text.

    Each of the rounds takes a share of the texts by their ``turn``, so that a text is read in
    ``passes`` of them. Returns the network and how many words and ends it has read."""
    n_read, kind = 0, network.word_type
    for r in range(rounds):
        start = numbered.sparkSession.sparkContext.broadcast(network)

        def train(batches: Iterator[pa.RecordBatch], start=start, rate=rate * (1 - r / rounds)) -> np.ndarray:
            own = start.value.copy()
            lines = (np.concatenate(read_words(b["words"], kind)).astype(np.int64) for b in batches if b.num_rows)
            n = own.train((line[a : a + piece] for line in lines for a in range(0, len(line), piece)), rate)
            return np.append(own.flat() * np.float32(n), n)

        now = numbered.where(F.pmod(F.col("turn") + r, F.lit(rounds)) < passes).select("words")
        total = add_up(now, train, np.zeros(len(network.flat()) + 1, np.float32))
        if total[-1]:
            n_read += int(total[-1])
            network = network.copy(total[:-1] / total[-1])  # the mean of all tasks, by words read
        start.destroy()
    return network, n_read


def score_documents(
    documents: DataFrame,
    held_out: str,
    passes: int = 1,
    modelled_share: float = 0.57,
    classes: int = 40,
    hidden: int = 32,
    max_shared: int = 500_000,
    seed: int = 5,
) -> DataFrame:
    """Add the log10 probability of every document by the model (``score``) and by word counts
    alone (``base_score``), with ``held_out``, ``n_tokens``, ``n_known`` and ``train_tokens``.

    The result carries all other columns but the text. ``held_out`` is an SQL condition on the
    documents' columns. Columns with the names of added ones are replaced. The network reads the training
    documents ``passes`` times, up to six; small corpora gain from more.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    added = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    own = [c for c in documents.columns if c.lower() not in added and c != "text"]
    rows = documents.select(
        F.struct(F.lit(0).alias("no column"), *[F.col(f"`{c}`") for c in own]).alias("own"),
        F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
        F.xxhash64("doc_id", "text").alias("turn"),
        "text",
    )
    training = rows.where("NOT held_out")
    counts = word_counts(training).checkpoint()
    n_texts = training.count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    train_tokens, types = total[0] + n_texts, total[1] + (n_texts > 0)
    base_log = float(np.log10(train_tokens + 0.5 * (types + 1)))
    vocabulary = choose_words(counts, n_texts, modelled_share, max_shared)
    network = vocabulary and Network.create(vocabulary.modelled.astype(float), vocabulary.rest[:, 0], classes, hidden, seed)
    kind = network.word_type if network else np.dtype(np.uint8)
    shared = spark.sparkContext.broadcast(vocabulary)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        for part in slices(batches, "text"):
            words = split_words(texts_of(part["text"]), lower=True)
            n_words = np.diff(words.first)
            c, numbers = v.look_up(words) if v else (np.full(len(words.key), -1), np.zeros(len(words.key), np.int64))
            here = c >= 0
            log = np.where(here, np.log10(np.maximum(c, 0) + 0.5), 0.0)
            inside = np.zeros(len(c))
            if v:  # a word's share of its spelling class, by count
                rest = numbers >= len(v.modelled)
                inside[rest] = log[rest] - np.log10(v.rest[:, 0] + 0.5 * (v.rest[:, 1] + 1))[numbers[rest] - len(v.modelled)]
            away = np.concatenate([[0], np.cumsum(~here)])[words.first].astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(away), pa.array(words.key[~here].view(np.int64)))
            line = np.insert(numbers, words.first[:-1], 0).astype(kind)
            edges = words.first + np.arange(len(words.first))
            new = [n_words + 1, words.per_text_words(here.astype(np.int64)), words.per_text_words(log), words.per_text_words(inside)]
            lines = pa.array([line[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
            yield pa.record_batch([*part.columns[:-1], *map(pa.array, new), rare, lines], names=[*carried, *extra])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            logs = learnt.value.score([t[1:] for t in read_words(b["words"], kind)]) / np.log(10)
            yield pa.record_batch([*b.columns[:-1], pa.array(logs)], names=[*b.schema.names[:-1], "model_log"])

    carried, extra = ["own", "held_out", "turn"], ["n_tokens", "shared_known", "plain", "inside", "rare", "words"]
    schema = rows.drop("text").schema
    for name, type_ in zip(extra, (T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType(), T.ArrayType(T.LongType()), T.BinaryType())):
        schema = schema.add(name, type_)
    numbered = rows.mapInArrow(number, schema).checkpoint().withColumn("row", F.monotonically_increasing_id())
    rare = (
        numbered.select("row", F.explode("rare").alias("key"))
        .join(counts.select("key", "n"), "key", "left")
        .groupBy("row")
        .agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"))
    )
    texts = numbered
    if network:
        learnt = spark.sparkContext.broadcast(learn(numbered.where("NOT held_out").select("turn", "words"), network, passes)[0])
        texts = numbered.select("own", "held_out", "n_tokens", "shared_known", "plain", "inside", "row", "words")
        texts = texts.mapInArrow(score, texts.drop("words").schema.add("model_log", "double"))
    more = F.coalesce("rare_log", F.lit(0.0))
    base = F.col("plain") + more + F.lit(float(np.log10(n_texts + 0.5))) - F.col("n_tokens") * F.lit(base_log)
    return texts.join(rare, "row", "left").select(
        *[F.col(f"own.`{c}`").alias(c) for c in own],
        "held_out",
        "n_tokens",
        (F.col("shared_known") + F.coalesce("rare_known", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("model_log") + F.col("inside") + more if network else base).alias("score"),
    )
