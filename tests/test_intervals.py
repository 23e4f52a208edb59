"""Boosted trees, the time budget of the model search, and intervals around filled values."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from cpgfill.plans import intervals


def test_half_widths_by_brute_force(spark):
    rng = random.Random(8)
    held = {("a", "le_100"): [rng.choice([3.0, 3.001, 7.5, rng.random() * 90]) for _ in range(500)], ("a", "le_500"): [1.0] * 9,
            ("a", "le_1000"): [2.0] * 8, ("b", "le_100"): [float(i) for i in range(19)]}
    table = spark.createDataFrame([(*key, r) for key, values in held.items() for r in values], "source_sample string, distance_class string, residual double")
    found = {(row.source_sample, row.distance_class): (row.n_residuals, row.half_width) for row in intervals.half_widths(table).collect()}
    for key, values in held.items():
        rank = -(-9 * (len(values) + 1) // 10)
        assert found[key] == (len(values), sorted(values)[rank - 1] if rank <= len(values) else 100.0)


def test_intervals_hold_what_they_promise(spark, data_root):
    for row in intervals.interval_holdout_eval(spark, f"{data_root}/sf0.1").collect():
        assert row.n_holdout < 1000 or (0.85 <= row.share_inside <= 0.95 and row.mean_width < 100)
