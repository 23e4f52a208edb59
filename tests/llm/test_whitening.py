"""Whitened vectors against a direct decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from cpgfill.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, vector array<long>, total string"


def directly(vectors: np.ndarray, wanted: int):
    n, sums = len(vectors), vectors.sum(0)
    centred = (n * vectors - sums) / n
    values, ways = np.linalg.eigh(centred.T @ centred / n)
    values, ways = values[::-1][:wanted], ways[:, ::-1][:, :wanted]
    return centred @ ways / np.sqrt(values), values / np.trace(centred.T @ centred / n), ((n * vectors - sums) ** 2).sum(1)


def test_matches_direct_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-40, 40, (700, 40)) * np.arange(1, 41) + 1_000_000
    vectors[5] = vectors[6]
    table = spark.createDataFrame([(i, row.tolist(), "clash") for i, row in enumerate(vectors)], SCHEMA).repartition(5)
    found = whiten(table, 9).orderBy("vec_id", "component").toPandas()
    whitened, explained, deviation = directly(vectors, 9)
    ours = found.whitened.to_numpy().reshape(-1, 9)
    ours *= np.sign((ours * whitened).sum(0))
    assert np.abs(ours - whitened).max() < 1e-9
    assert np.abs(found.explained.to_numpy().reshape(-1, 9) - explained).max() < 1e-12
    assert [int(d) for d in found.deviation[::9]] == deviation.tolist()
    assert found.identity_error.max() < 1e-10 and set(found.n) == {700}


def test_filters_find_components_of_a_wide_spectrum():
    """More dimensions than the block has columns, eigenvalues close to each other, some of them zero."""
    rng = np.random.default_rng(1)
    ways = np.linalg.qr(rng.normal(size=(150, 150)))[0]
    spectrum = np.concatenate([[1e4, 50, 49.9], np.linspace(12, 8, 120), np.zeros(27)])
    matrix = (ways * spectrum) @ ways.T
    values, found = leading_components(lambda block: matrix @ block, 150, 10)
    assert np.allclose(values, spectrum[:10], rtol=1e-12)
    assert np.abs(np.abs((found * ways[:, :10]).sum(0)) - 1).max() < 1e-12


def test_odd_rows_are_left_out(spark):
    good = [(i, [i, i * i % 7], "") for i in range(1, 9)]
    odd = [(20, None, ""), (21, [1, None], ""), (22, [], ""), (23, [1, 2, 3], ""), (24, [1 << 60, 0], "")]
    found = whiten(spark.createDataFrame(good + odd, SCHEMA))
    assert {(row.vec_id, row.component) for row in found.collect()} == {(i, c) for i, _, _ in good for c in (1, 2)}


def test_large_entries_have_exact_deviations(spark):
    vectors = np.array([[1 << 40, 5], [-(1 << 41), 6], [7, 8]], object)
    found = whiten(spark.createDataFrame([(i, row.tolist(), "") for i, row in enumerate(vectors)], SCHEMA), 1).orderBy("vec_id").collect()
    assert [int(row.deviation) for row in found] == [int(d) for d in ((3 * vectors - vectors.sum(0)) ** 2).sum(1)]


@pytest.mark.parametrize("rows", [[], [(1, [4, 4], "")], [(1, [4, 4], ""), (2, [4, 4], "")]])
def test_vectors_without_variance_have_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_constant_dimension_is_no_component(spark):
    found = whiten(spark.createDataFrame([(i, [i, 3], "") for i in range(4)], SCHEMA))
    assert [row.component for row in found.collect()] == [1] * 4
