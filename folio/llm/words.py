"""Splitting and hashing the words of many texts at once.

Texts are handled as UTF-8 bytes. Words are runs of bytes other than ASCII white
space (space, tab, line feed, vertical tab, form feed, carriage return), so a
word never depends on the Unicode version of the machine that reads it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = np.where(SPACE, np.uint64(0), _RANDOM.integers(1, 2**63, 256, dtype=np.uint64))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``most_bytes`` of text, and at least one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        size = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        piece = (np.cumsum(size) - size) // most_bytes
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


@dataclass
class Words:
    """The words of several texts, in order. ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray  # bytes of all texts, each followed by a line feed
    text_start: np.ndarray  # where each text starts in data; one more for the end
    start: np.ndarray  # where each word starts in data
    end: np.ndarray
    text: np.ndarray  # the text that each word belongs to
    first: np.ndarray
    key: np.ndarray  # 64-bit hash of each word

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum a value given per byte over each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.text_start[1:]] - total[self.text_start[:-1]]

    def per_text_words(self, values: np.ndarray) -> np.ndarray:
        """Sum a value given per word over each text."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.first[1:]] - total[self.first[:-1]]


def split_words(texts: list[bytes], lower: bool = False) -> Words:
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    if lower:
        data = LOWER[data]
    length = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    text_start = np.concatenate([[0], np.cumsum(length)])
    space = SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(data) and not space[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[::2], edge[1::2]
    first = np.searchsorted(start, text_start)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    if len(start):
        longest = int((end - start).max())
        place = np.arange(start[0], len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))
        value = _BYTE_VALUE[data[start[0] :]]
        value *= powers(_BASE, longest + 1).take(place, mode="clip")  # places past the longest word are white space
        key = mix(np.add.reduceat(value, start - start[0]) + (end - start).astype(np.uint64))
    else:
        key = np.zeros(0, np.uint64)
    return Words(data, text_start, start, end, text, first, key)


def window_keys(key: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; one for each start that leaves room."""
    n = len(key) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(key * powers(_BASE, len(key)))])
    return mix((total[size:] - total[:-size]) * powers(_BASE_INVERSE, n))


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of ``size`` words that begins at one of ``starts``."""
    step = np.zeros(n + 1, np.int64)
    np.add.at(step, starts, 1)
    np.add.at(step, np.minimum(starts + size, n), -1)
    return np.cumsum(step[:-1]) > 0
