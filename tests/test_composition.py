"""Shares of tissues equal a direct search over the result of fast mode."""

from __future__ import annotations

import numpy as np
import pytest

from cpgfill.operators.composition import SCHEMA, best_shares, normal_tissue, tissue_shares
from cpgfill.plans import fast, gapreports


def test_names_of_normal_samples():
    names = {"a_colon_N": "colon", "a_colon_T": None, "a_cólon_N": "cólon", "_colon_N": None, "a_b_colon_N": None, "a__N": None, "N": None, "a_colon_n": None}
    assert {name: normal_tissue(name) for name in names} == names


@pytest.mark.parametrize("seed", range(30))
def test_no_other_shares_are_better(seed):
    rng = np.random.default_rng(seed)
    size = rng.integers(1, 7)
    errors = rng.normal(rng.uniform(-2, 2, size), rng.uniform(0, 3, size), (50, size))
    if seed % 3 == 0:
        errors[:, 0] = 0  # the sample is just like one tissue
    if seed % 5 == 0:
        errors[:, -1] = errors[:, 0]  # two tissues are alike
    products = errors.T @ errors
    shares = best_shares(products)
    assert shares.min() >= 0 and np.isclose(shares.sum(), 1)
    # At the minimum of a convex function no step towards a single tissue goes down.
    slope = products @ shares
    assert (slope - shares @ slope).min() >= -1e-5 * np.trace(products)
    if seed % 3 == 0 and seed % 5:
        assert shares[0] > 0.999


def test_mixtures_are_found(spark):
    """Made-up samples: a mixture of three parts colon and one part liver, and one without a measured site."""
    samples = ["a_colon_N", "a_liver_N", "b_colon_N", "c_lung_N", "mix", "none", "unseen_bone_N"]
    rng = np.random.default_rng(1)
    rows = []
    for i in range(200):
        colon, liver, lung = rng.uniform(0, 100, 3).tolist()
        values = [colon + 1, liver, colon - 1, None if i % 4 == 0 else lung, 0.75 * colon + 0.25 * liver, 5.0, None]
        rows.append((values, [True, True, True, True, i % 2 == 1, False, False]))
    sites = spark.createDataFrame(rows, "values array<double>, measured array<boolean>")
    found = {(r.source_sample, r.tissue): r for r in tissue_shares(sites, samples, set(samples[:-1])).collect()}
    mix = [found["mix", tissue] for tissue in ("colon", "liver", "lung")]
    assert np.allclose([r.share for r in mix], [0.75, 0.25, 0], atol=1e-3) and mix[0].n_sites == 100 and mix[0].rmse < 0.01
    assert [tuple(found["none", "colon"])[2:], ("none", "bone") in found, ("a_liver_N", "liver") in found] == [(0, None, None), False, False]
    assert ("a_colon_N", "colon") in found and found["a_colon_N", "colon"].rmse == pytest.approx(2, abs=0.01)
    assert tissue_shares(sites.limit(0), samples, set()).schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()


def test_equals_a_direct_computation(spark, sf001):
    result = fast.fast_impute_run(spark, sf001).toPandas()
    values = result.pivot(index=["chr", "start"], columns="source_sample", values="methylation")
    measured = result.assign(m=result["sample"] != "imputed").pivot(index=["chr", "start"], columns="source_sample", values="m").eq(True)
    found = gapreports.tissue_composition_run(spark, sf001).toPandas().set_index(["source_sample", "tissue"]).sort_index()
    assert set(found.index.get_level_values(0)) == set(values.columns)
    for sample, rows in found.groupby(level=0):
        normals = [s for s in values.columns if normal_tissue(s) and s != sample and values[s].notna().any()]
        profiles = values[normals].T.groupby([normal_tissue(s) for s in normals]).mean().T
        at = measured[sample] & profiles.notna().all(axis=1)
        assert list(profiles.columns) == [t for _, t in rows.index] and (rows.n_sites == at.sum()).all()
        if at.any():
            left = values[sample][at] - profiles[at] @ rows.share.to_numpy()
            assert np.isclose(np.sqrt((left**2).mean()), rows.rmse.iloc[0], atol=1e-6)
            slope = -(profiles[at].T @ left) / at.sum()
            assert (slope - slope @ rows.share.to_numpy()).min() >= -0.1
