"""Which tissues a sample's DNA comes from, by its likeness to normal samples of each tissue.

A sample is explained as a mixture: the shares of the tissues that come closest to its measured values. Since shares sum to 1, the
error of a mixture is the same mixture of the tissues' own errors. All that the best shares depend on is therefore one small matrix
for each sample, the products of these errors summed over the sites, which tasks add up where the sites lie.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "source_sample string, tissue string, n_sites long, share double, rmse double"
#: Added to the matrix, as a part of its trace, so that tissues that are alike have one solution.
RIDGE = 1e-10
TOLERANCE = 1e-6


def normal_tissue(sample: str) -> str | None:
    """The tissue of a normal sample, named <donor>_<tissue>_N; None for any other name."""
    parts = sample.split("_")
    return parts[1] if len(parts) == 3 and all(parts) and parts[2] == "N" else None


def best_shares(products: np.ndarray) -> np.ndarray:
    """The shares w (none negative, sum 1) with the least w' products w.

    They are in proportion to the u >= 0 with the least u' products u / 2 - sum(u), which an active-set search finds: it
    frees the share that promises most, and fixes those at 0 that would fall below.
    """
    size = len(products)
    matrix = products + max(RIDGE * np.trace(products), np.finfo(float).tiny) * np.eye(size)
    matrix = matrix / np.trace(matrix)
    u, free = np.zeros(size), np.zeros(size, bool)
    for _ in range(10 * size):
        gain = np.where(free, -np.inf, 1 - matrix @ u)
        if gain.max() <= TOLERANCE:
            break
        free[gain.argmax()] = True
        while True:
            best = np.zeros(size)
            best[free] = np.linalg.solve(matrix[np.ix_(free, free)], np.ones(free.sum()))
            below = free & (best <= 0)
            if not below.any():
                break
            step = (u[below] / (u[below] - best[below] + np.finfo(float).tiny)).min()
            u = u + step * (best - u)
            free &= u > TOLERANCE * u.max()
            u[~free] = 0
        u = best
    return u / u.sum()


class Profiles:
    """Which tissues each sample is compared with; ``filled`` tells the samples that have any value."""

    def __init__(self, samples: Sequence[str], filled: set[str]):
        self.samples, self.own = list(samples), [normal_tissue(s) for s in samples]
        held = [tissue if s in filled else None for s, tissue in zip(self.samples, self.own, strict=True)]
        self.tissues = sorted({t for t in held if t is not None})
        self.members = np.array([[t == tissue for tissue in self.tissues] for t in held], float).reshape(len(held), len(self.tissues))
        # A sample is no part of the profile it is compared with.
        self.compared = [np.flatnonzero(self.members.sum(0) - row > 0) if s in filled else np.zeros(0, int)
                         for s, row in zip(self.samples, self.members, strict=True)]

    def errors(self, values: np.ndarray, measured: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Per sample: profiles less its own value, at the sites where it is measured and all profiles have a value."""
        held = ~np.isnan(values)
        values = np.where(held, values, 0.0)
        totals, counts = values @ self.members, held @ self.members
        for i, tissues in enumerate(self.compared):
            if len(tissues):
                at, member = np.flatnonzero(measured[:, i]), self.members[i]
                own = values[at, i][:, None]
                total, count = (totals[at] - own * member)[:, tissues], (counts[at] - held[at, i][:, None] * member)[:, tissues]
                known = (count > 0).all(1)
                yield i, total[known] / count[known] - own[known]


def tissue_shares(sites: DataFrame, samples: Sequence[str], filled: set[str]) -> DataFrame:
    """Per sample and tissue: the tissue's share, and the root mean squared difference that the mixture leaves.

    ``sites`` has one array of ``values`` and one of ``measured`` flags per site, in the order of ``samples``. A sample without
    a site to compare has null shares. Tasks hold one number for each sample and pair of tissues.
    """
    profiles = Profiles(samples, filled)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {i: [0, np.zeros((len(t), len(t)))] for i, t in enumerate(profiles.compared) if len(t)}
        for batch in batches:
            values, measured = (batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) for c in ("values", "measured"))
            for i, errors in profiles.errors(values.astype(float), measured.astype(bool)):
                sums[i][0] += len(errors)
                sums[i][1] += errors.T @ errors
        for i, (n, products) in sums.items():
            yield pa.RecordBatch.from_pydict({"i": pa.array([i], pa.int32()), "n": pa.array([n], pa.int64()), "products": pa.array([products.tobytes()], pa.binary())})

    def solved(group: pa.Table) -> pa.Table:
        i, n = group.column("i")[0].as_py(), sum(group.column("n").to_pylist())
        tissues = [profiles.tissues[t] for t in profiles.compared[i]]
        products = np.zeros((len(tissues), len(tissues)))
        for part in group.column("products"):
            products += np.frombuffer(part.as_py()).reshape(products.shape)
        shares = best_shares(products) if n else np.zeros(len(tissues))
        rmse = float(np.sqrt(max(0.0, shares @ products @ shares) / n)) if n else None
        return pa.table({"source_sample": pa.array([profiles.samples[i]] * len(tissues)), "tissue": pa.array(tissues), "n_sites": pa.array([n] * len(tissues), pa.int64()),
                         "share": pa.array(shares if n else [None] * len(tissues), pa.float64()), "rmse": pa.array([rmse] * len(tissues), pa.float64())})

    return sites.select("values", "measured").mapInArrow(partial, "i int, n long, products binary").groupBy("i").applyInArrow(solved, SCHEMA)
