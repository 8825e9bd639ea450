"""Whitening vectors onto their leading principal components.

The components are the leading eigenvectors of the vectors' covariance. That matrix is never
built: Spark multiplies it with a narrow block of columns, by passing over the centred vectors
once for each product. A Chebyshev polynomial of the covariance, evaluated by its recurrence
in a few such passes, raises the wanted part of the spectrum and damps the rest. Then the
block is made orthonormal, a small projected problem gives the best eigenvectors within it,
and this is repeated until their residuals certify them.

Vectors hold whole numbers, so that their sums are exact and do not depend on the order in
which tasks end. Those that are null, empty or hold a null are left out; all others must be
of one length. Repeated vectors count as often as they occur. If the vectors vary in fewer
directions than components are asked for, there are only that many; none if all are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.sums import add_up

LOW_BITS = 26
ENTRIES_PER_TASK = 8_000_000


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class Whitening:
    n: int
    total: np.ndarray  # exact sum of all vectors
    components: np.ndarray  # one unit eigenvector in each column
    variances: np.ndarray
    trace: float
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.total / self.n) @ (self.components / np.sqrt(self.variances))

    def deviation(self, vectors: np.ndarray) -> list[int]:
        """Squared distance from the mean, times the square of ``n``: a whole number, exact."""
        away = vectors * self.n - self.total
        high, low = away >> LOW_BITS, away & (1 << LOW_BITS) - 1  # squares of parts fit into 64 bits
        parts = [(a * b).sum(1).tolist() for a, b in ((high, high), (high, low), (low, low))]
        return [(a << 2 * LOW_BITS) + (b << LOW_BITS + 1) + c for a, b, c in zip(*parts)]


def fit(vectors: DataFrame, components: int = 8, block: int = 32, degree: int = 12, tolerance: float = 1e-13, most_rounds: int = 200) -> Whitening | None:
    """The leading components of the arrays in column ``vector``; None if there are no vectors.

    ``block`` columns are worked on at once, more than are wanted, for a wider gap to the damped
    part. A residual is at most ``tolerance`` of the largest variance, or as small as rounding
    allows.
    """
    longest = vectors.agg(F.max(F.size("vector")), F.min(F.size("vector"))).first()
    if longest[0] is None:
        return None
    if longest[0] != longest[1]:
        raise ValueError(f"vectors have {longest[1]} to {longest[0]} entries; all must have as many")
    size = longest[0]

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((np.append(matrix(b["vector"]).sum(0), b.num_rows) for b in batches), np.zeros(size + 1, np.int64))

    *total, n = add_up(vectors, count, np.zeros(size + 1, np.int64)).tolist()
    total = np.array(total)
    mean = total / n

    def covariance_times(columns: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            out = np.zeros_like(columns)
            for b in batches:
                centred = matrix(b["vector"]) - mean
                out += centred.T @ (centred @ columns)
            return out

        return add_up(vectors, multiply, columns) / n

    squares = add_up(vectors, lambda batches: sum((((matrix(b["vector"]) - mean) ** 2).sum(0) for b in batches), np.zeros(size)), mean)
    trace = float(squares.sum() / n)
    if trace == 0:
        return Whitening(n, total, np.zeros((size, 0)), np.zeros(0), trace)
    found = np.random.default_rng(1).standard_normal((size, min(size, max(block, components))))
    worst = np.inf
    for _ in range(most_rounds):
        found = np.linalg.qr(found)[0]
        product = covariance_times(found)
        variances, turn = np.linalg.eigh((found.T @ product + product.T @ found) / 2)
        variances, turn = variances[::-1], turn[:, ::-1]
        found, product = found @ turn, product @ turn
        top, before = variances[0], worst
        worst = np.linalg.norm(product - found * variances, axis=0)[:components].max() / top
        if worst <= tolerance or before / 2 < worst < 1e-10:  # rounding allows for no less
            break
        half = max(variances[-1], 1e-9 * top) / 2  # the spectrum from 0 to 2 * half is damped
        scale = start = half / (top - half)
        last, found = found, (product - half * found) * (start / half)
        for _ in range(degree - 1):
            following = 1 / (2 / start - scale)
            last, found = found, (covariance_times(found) - half * found) * (2 * following / half) - scale * following * last
            scale = following
    else:
        raise RuntimeError(f"components are not certain after {most_rounds} rounds; give a larger block")
    varied = variances[:components] > 1e-12 * top
    return Whitening(n, total, found[:, :components][:, varied], variances[:components][varied], trace)


def covariance_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of whitened vectors and the identity."""
    k = len(model.variances)

    def multiply(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        out = np.zeros((k, k))
        for b in batches:
            white = model.apply(matrix(b["vector"]))
            out += white.T @ white
        return out

    return float(np.abs(add_up(vectors, multiply, np.zeros((k, k))) / model.n - np.eye(k)).max(initial=0))


def whiten(rows: DataFrame, column: str = "vector", components: int = 8, **fitting) -> DataFrame:
    """One row for each vector and component, numbered from 1 by falling variance.

    Carries all other columns and adds ``component``, ``n`` vectors, ``deviation`` (see
    ``Whitening.deviation``), ``whitened``, ``explained``, the component's share of the variance, and
    ``identity_error``, the certificate of ``covariance_error``. Columns with these names are replaced.
    """
    added = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    names = [a.split()[0] for a in added.split(", ")]
    own = [c for c in rows.columns if c != column and c.lower() not in names]
    whole = F.col(f"`{column}`")
    rows = rows.where(F.size(whole) > 0).where(F.forall(whole, lambda x: x.isNotNull())).select(*[F.col(f"`{c}`") for c in own], whole.alias("whitened vector"))
    vectors = rows.select(F.col("whitened vector").alias("vector"))
    entries = vectors.agg(F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()[0]
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, entries // ENTRIES_PER_TASK)
    vectors = vectors.coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)  # small files would make many passes slow
    model = fit(vectors, components, **fitting)
    if model:
        model.identity_error = covariance_error(vectors, model)
    vectors.unpersist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            x, k = matrix(b.columns[-1]), len(model.variances)
            each = np.repeat(np.arange(len(x)), k)
            new = [
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.n)),
                pa.array([Decimal(d) for d in model.deviation(x)], pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(model.apply(x).ravel()),
                pa.array(np.tile(model.variances / model.trace, len(x)) if k else np.zeros(0)),
                pa.array(np.full(len(each), model.identity_error)),
            ]
            yield pa.record_batch([*(c.take(pa.array(each)) for c in b.columns[:-1]), *new], names=[*own, *names])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]), added])
    return rows.mapInArrow(run, schema)
