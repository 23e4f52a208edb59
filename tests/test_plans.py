"""Plan checks: no Python in the hot path, no unpartitioned or quadratic windows, the grid unshuffled."""

from __future__ import annotations

import re

from cpgfill.plans import fast, gapreports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fast_plan_is_all_jvm(spark, sf0001):
    plan = _plan(fast.fast_impute_run(spark, sf0001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "UnboundedFollowing" not in plan


def test_every_window_is_partitioned(spark, sf0001):
    plan = _plan(fast.fast_impute_run(spark, sf0001))
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), "a window without partition keys"


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def _ancestors(lines: list[str], i: int) -> list[str]:
    out, depth = [], _depth(lines[i])
    for line in reversed(lines[:i]):
        d = _depth(line)
        if d < depth:
            out.append(line)
            depth = d
    return out


def test_sample_grid_is_never_shuffled(spark, sf0001):
    """The samples-by-sites grid is exploded inside the site partitions and sorted in place."""
    lines = _plan(fast.fast_impute_run(spark, sf0001)).splitlines()
    grid = [i for i, line in enumerate(lines)
            if "Generate explode" in line and "start#" in line.rsplit("]), [", 1)[-1]]
    assert grid
    for i in grid:
        chain = _ancestors(lines, i)
        first = next(line for line in chain if any(k in line for k in ("Exchange", "Sort", "Window")))
        assert "Exchange" not in first, first


def test_matrix_is_built_where_the_grid_is(spark, sf0001):
    lines = _plan(gapreports.methylation_matrix(spark, sf0001)).splitlines()
    grid = [i for i, line in enumerate(lines)
            if "Generate explode" in line and "start#" in line.rsplit("]), [", 1)[-1]]
    assert grid
    for i in grid:
        assert not [line for line in _ancestors(lines, i) if "Exchange" in line]
