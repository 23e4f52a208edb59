"""Principal components of samples, from the products of each pair of samples over all sites.

There are far more sites than samples, so the components come from the samples-by-samples matrix of products. Tasks
add it up over their sites, Spark sums its rows over the tasks, and only the finished matrix reaches the driver:
eight bytes for each pair of samples, whatever the number of sites.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A component with a smaller part of all variance is rounding noise.
LEAST_SHARE = 1e-9
SCHEMA = "source_sample string, component int, score double, share double"


def centred(values: np.ndarray) -> np.ndarray:
    """Each site's values (a row) less their mean; 0 where a sample has none."""
    held = ~np.isnan(values)
    means = np.where(held, values, 0.0).sum(1) / np.maximum(held.sum(1), 1)
    return np.where(held, values - means[:, None], 0.0)


def sample_products(sites: DataFrame, n_samples: int) -> np.ndarray:
    """Products of each pair of samples, summed over all sites; ``sites`` has one array ``values`` per site."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_samples, n_samples))
        for batch in batches:
            rows = centred(batch.column("values").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, n_samples))
            total += rows.T @ rows
        for i, row in enumerate(total):
            yield pa.RecordBatch.from_pydict({"i": pa.array([i], pa.int32()), "row": pa.array([row.tobytes()], pa.binary())})

    def added(group: pa.Table) -> pa.Table:
        total = np.zeros(n_samples)
        for part in group.column("row"):
            total += np.frombuffer(part.as_py())
        return pa.table({"i": group.column("i").slice(0, 1), "row": pa.array([total.tobytes()], pa.binary())})

    rows = sites.select("values").mapInArrow(partial, "i int, row binary").groupBy("i").applyInArrow(added, "i int, row binary").collect()
    products = np.zeros((n_samples, n_samples))
    for i, row in rows:
        products[i] = np.frombuffer(row)
    return (products + products.T) / 2


def sample_components(sites: DataFrame, samples: Sequence[str], components: int = 5) -> DataFrame:
    """Each sample's coordinates along the leading components, and the component's share of all variance.

    ``samples`` names the entries of each site's ``values``. In each component the coordinate farthest from 0 is positive.
    """
    variances, ways = np.linalg.eigh(sample_products(sites, len(samples)))
    shares = np.maximum(variances[::-1], 0.0) / max(variances.clip(0).sum(), np.finfo(float).tiny)
    rows = []
    for k in range(min(components, len(samples))):
        if shares[k] >= LEAST_SHARE:
            scores = ways[:, -1 - k] * np.sqrt(variances[-1 - k])
            scores *= np.sign(scores[np.abs(scores).argmax()])
            rows += [(name, k + 1, float(score), float(shares[k])) for name, score in zip(samples, scores, strict=True)]
    return sites.sparkSession.createDataFrame(rows, SCHEMA)
