"""Gap filling across samples, and components of samples."""

from __future__ import annotations

import numpy as np
import pytest
from cpgfill.operators.components import sample_components as components_of
from cpgfill.plans import cohortfill, gapreports
from cpgfill.plans.context import Run

KEY = ["source_sample", "chr", "start"]


def test_hidden_anchors_are_filled_better_than_by_interpolation(spark, sf001):
    found = cohortfill.cohort_holdout_eval(spark, sf001).where("n_both > 0").toPandas()
    error = lambda name: (found[name] * found.n_both).sum() / found.n_both.sum()
    assert found.n_both.sum() >= 500
    assert error("mae_cohort") <= 0.8 * error("mae_interpolation")


def test_gaps_are_filled_from_neighbours_or_other_samples(spark, sf001):
    """Anchors stay, and a gap has a value exactly if both neighbours are in reach or another sample has an anchor there."""
    gaps = Run(spark, sf001).gaps_fast.toPandas().set_index(KEY).sort_index()
    found = cohortfill.cohort_impute_run(spark, sf001).toPandas().set_index(KEY).sort_index()
    assert found.index.equals(gaps.index) and found.index.is_unique
    anchor = gaps.avg.notna()
    measured_there = anchor.groupby(["chr", "start"]).transform("sum") > 0
    fillable = ~anchor & ((gaps.b_dist.le(1000) & gaps.f_dist.le(1000)) | measured_there)
    assert np.allclose(found.methylation[anchor], gaps.avg[anchor].clip(0, 100))
    assert (found["sample"] == "imputed").equals(fillable)
    assert found.methylation[fillable].between(0, 100).all() and found.methylation[~anchor & ~fillable].isna().all()


@pytest.mark.parametrize("columns", [6, 2])
def test_components_equal_a_direct_decomposition(spark, columns):
    rng = np.random.default_rng(columns)
    values = rng.normal(50, 20, (200, columns))
    values[rng.random(values.shape) < 0.2] = np.nan
    values[3] = np.nan
    names = [f"s{i}" for i in range(columns)]
    table = spark.createDataFrame([([None if np.isnan(v) else float(v) for v in row],) for row in values], "values array<double>").repartition(3)
    found = components_of(table, names, 5).toPandas().pivot(index="source_sample", columns="component")
    means = np.array([np.nanmean(row) if not np.isnan(row).all() else 0 for row in values])
    matrix = np.nan_to_num(values - means[:, None]).T
    ways, lengths, _ = np.linalg.svd(matrix, full_matrices=False)
    kept = min(5, columns - 1)
    assert found["score"].shape[1] == kept
    for k in range(kept):
        scores = ways[:, k] * lengths[k]
        assert np.allclose(found["score"][k + 1], scores * np.sign(scores[np.abs(scores).argmax()]))
        assert np.allclose(found["share"][k + 1], lengths[k] ** 2 / (lengths**2).sum())


def test_components_of_all_samples(spark, sf001):
    found = gapreports.sample_components(spark, sf001).toPandas().pivot(index="source_sample", columns="component", values="score")
    assert found.shape == (len(Run(spark, sf001).samples), 5)
    assert np.abs(found.sum()).max() < 1e-6
    products = found.T @ found
    assert np.abs(products - np.diag(np.diag(products))).max().max() < 1e-6 * np.diag(products).max()
