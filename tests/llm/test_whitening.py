"""Whitened vectors against a dense eigendecomposition, over vectors made up for the tests."""

import numpy as np
import pytest

from folio.llm import whitening

SCHEMA = "vec_id long, vector array<long>, n string"


def rows_of(x):
    return [(i, v, "clash") for i, v in enumerate(x.tolist())]


@pytest.mark.parametrize("size, block", [(6, 32), (60, 20)])
def test_components_equal_a_dense_decomposition(spark, size, block):
    random = np.random.default_rng(size)
    x = (random.standard_normal((500, size)) * np.linspace(900, 300, size)).astype(int) + 10**6
    x[1] = x[0]
    odd = [(-1, None, ""), (-2, [1, None], ""), (-3, [], ""), (None, x[0].tolist(), "")]
    got = whitening.whiten(spark.createDataFrame(rows_of(x) + odd, SCHEMA).repartition(3), components=4, block=block).toPandas()
    x = np.concatenate([x, x[:1]])
    centred = x - x.mean(0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(got) == 4 * len(x) and set(got.n) == {len(x)} and got.identity_error[0] < 1e-9
    for k in range(4):
        part = got[(got.component == k + 1) & got.vec_id.notna()].sort_values("vec_id")
        wanted = centred[:-1] @ vectors[:, -1 - k] / np.sqrt(variances[-1 - k])
        assert min(np.abs(part.whitened - wanted).max(), np.abs(part.whitened + wanted).max()) < 1e-9
        assert part.explained.iloc[0] == pytest.approx(variances[-1 - k] / variances.sum())
        assert list(part.deviation) == [sum((len(x) * a - b) ** 2 for a, b in zip(v, x.sum(0).tolist())) for v in x[:-1].tolist()]


def test_few_directions_and_empty_tables(spark):
    x = np.outer(np.arange(20), [3, 1, 0]) + 7
    got = whitening.whiten(spark.createDataFrame(rows_of(x), SCHEMA)).toPandas()
    assert set(got.component) == {1} and got.explained[0] == pytest.approx(1)
    assert whitening.whiten(spark.createDataFrame(rows_of(x * 0), SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        whitening.whiten(spark.createDataFrame([(1, [1], ""), (2, [1, 2], "")], SCHEMA))


def test_deviations_beyond_64_bits_are_exact():
    n, total = 10**9, np.array([10**14, 5])
    model = whitening.Whitening(n, total, np.zeros((2, 0)), np.zeros(0), 1.0)
    assert model.deviation(np.array([[10**6, 9]])) == [(n * 10**6 - 10**14) ** 2 + (9 * n - 5) ** 2]
