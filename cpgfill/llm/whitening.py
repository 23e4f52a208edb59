"""Whitening of vectors: their leading principal components, each scaled to variance 1.

The components come from subspace iteration. A pass over the vectors multiplies their covariance V by a small
block of columns, as the mean of z (z·block) over the centred vectors z, so V itself is never built. A Chebyshev
polynomial of V, by its three-term recurrence one pass for each degree, damps the part of the spectrum that is not
wanted. QR and a Rayleigh-Ritz step then give components, and the next pass measures how far they are off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpgfill.session import checkpointed

#: Columns of the block beside those that are wanted, passes of one filter, and passes that look for the spectrum's lower end.
SPARE, DEGREE, LOWER_PASSES = 16, 16, 8
#: Components are certified when V·q differs from its multiple of q by less than this part of the largest eigenvalue.
TOLERANCE = 2e-14
MAX_FILTERS = 60
#: A filter makes no component more than e**LARGEST_GROWTH times as long, which leaves digits for the others.
LARGEST_GROWTH = 20
#: Partial results of all tasks are added up in so many groups before they reach the driver.
GROUPS = 16
#: Larger entries can't be told from their neighbours in double precision.
LARGEST = 1 << 52


@dataclass
class Centre:
    """The exact mean, sums / n, as whole numbers `low` and remainders `rest` (0 <= rest < n)."""

    n: int
    low: np.ndarray
    rest: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.low) - self.rest / self.n

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """For each vector the sum over dimensions of (n·x - sum)², exactly."""
        off = vectors - self.low
        if (self.n * (int(np.abs(off).max(initial=0)) + 1)) ** 2 * len(self.low) >= 1 << 63:
            off = off.astype(object)
        scaled = off * self.n - self.rest
        return [int(value) for value in (scaled * scaled).sum(1)]


def _stacked(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def covariance_product(vectors: DataFrame, centre: Centre) -> Callable[[np.ndarray], np.ndarray]:
    """A function that multiplies the covariance of `vectors` by a block of columns, in one pass over them."""
    dimensions = len(centre.low)

    def product(block: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for batch in batches:
                z = centre.centred(_stacked(batch, dimensions))
                total += z.T @ (z @ block)
            yield pa.RecordBatch.from_pydict({"place": pa.array([TaskContext.get().partitionId() % GROUPS], pa.int32()), "total": [total.tobytes()]})

        def added(group: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(part.as_py()) for part in group.column("total"))
            return pa.table({"total": [total.tobytes()]})

        parts = vectors.select("vector").mapInArrow(partial, "place int, total binary").groupBy("place").applyInArrow(added, "total binary").collect()
        return sum((np.frombuffer(part.total) for part in parts), np.zeros(block.size)).reshape(block.shape) / centre.n

    return product


def lower_bound(product: Callable[[np.ndarray], np.ndarray], dimensions: int, passes: int = LOWER_PASSES) -> float:
    """About the smallest eigenvalue or less, from a few Lanczos steps."""
    basis, diagonal, beside = [np.full(dimensions, dimensions**-0.5) * np.where(np.arange(dimensions) % 3, 1, -1)], [], []
    for _ in range(min(passes, dimensions)):
        new = product(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ new)
        for _ in range(2):
            new -= np.array(basis).T @ (np.array(basis) @ new)
        beside.append(np.linalg.norm(new))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis.append(new / beside[-1])
    inner = np.diag(diagonal) + np.diag(beside[: len(diagonal) - 1], 1) + np.diag(beside[: len(diagonal) - 1], -1)
    values, ways = np.linalg.eigh(inner)
    return max(0.0, values[0] - beside[len(diagonal) - 1] * abs(ways[-1, 0]))


def leading_components(product: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns."""
    wanted = min(wanted, dimensions)
    width = min(dimensions, wanted + SPARE)
    block = np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, width)))[0]
    low = lower_bound(product, dimensions) if width < dimensions else 0.0
    best = np.inf
    for _ in range(MAX_FILTERS):
        image = product(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        off = np.linalg.norm(image - block * values, axis=0)[:wanted] / max(values[0], np.finfo(float).tiny)
        # Rounding sets a floor; once the error is small and falls no more, the components are as good as doubles allow.
        if width == dimensions or off.max() <= TOLERANCE or best / 2 < off.max() <= 1e3 * TOLERANCE:
            return values[:wanted], block[:, :wanted]
        best = min(best, off.max())
        # Components that are found stay as they are, and the filter sees V without them. Otherwise the largest would drown the rest.
        found = int(np.argmax(off > TOLERANCE))
        done, weights, rest = block[:, :found], values[:found], block[:, found:]
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-3 * values[found])
        growth = np.arccosh(max(1.0, (values[found] - middle) / half))
        shifted = lambda columns, image: (image - done @ (weights[:, None] * (done.T @ columns)) - middle * columns) / half
        before, now = rest, shifted(rest, image[:, found:])
        for _ in range(min(DEGREE, max(2, int(LARGEST_GROWTH / max(growth, 1e-9)))) - 1):
            before, now = now, 2 * shifted(now, product(now)) - before
        block = np.linalg.qr(np.column_stack([done, now - done @ (done.T @ now)]))[0]
    raise ArithmeticError(f"the components are still off by {best:g} of the largest eigenvalue after {MAX_FILTERS} filters")


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each vector's coordinates along the leading principal components, every one with variance 1.

    `vectors` has vec_id and vector, an array of whole numbers such as quantized embeddings, whose sums are exact in any order.
    Rows count as often as they occur. Left out are rows with a vector that is null, empty, or holds a null or an
    entry beyond 2**52, and rows whose vector has another length than most (the longest of equally frequent lengths). Other columns are
    ignored. A component without variance can't be scaled and has no rows; an empty table gives no row.

    Returns for each vector and component: vec_id, component (from 1, by falling variance), n (vectors fitted), deviation
    (exact sum over dimensions of (n·x - sum of x)², a decimal), whitened, explained (the component's share of all variance) and
    identity_error (largest difference between the covariance of `whitened` and the identity matrix).
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    held = F.forall("vector", lambda x: x.isNotNull() & x.between(-LARGEST, LARGEST)) & (F.size("vector") > 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where(F.coalesce(held, F.lit(False)))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, dimensions = lengths["count"], lengths["length"]
    rows = checkpointed(rows.where(F.size("vector") == dimensions))
    sums = rows.select(F.posexplode("vector").alias("place", "x")).groupBy("place").agg(F.sum(F.col("x").cast("decimal(20,0)")).alias("total")).collect()
    totals = [int(row.total) for row in sorted(sums)]
    centre = Centre(n, np.array([total // n for total in totals]), np.array([total % n for total in totals]))

    product = covariance_product(rows, centre)
    spread = rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"total": [float((centre.centred(_stacked(b, dimensions)) ** 2).sum())]}) for b in batches), "total double")
    trace = (spread.agg(F.sum("total")).first()[0] or 0.0) / n
    values, directions = leading_components(product, dimensions, components)
    varied = values > 1e-12 * trace
    if not varied.any():
        return vectors.sparkSession.createDataFrame([], schema)
    values, scaled = values[varied], directions[:, varied] / np.sqrt(values[varied])
    error, explained, kept = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max()), values / trace, len(values)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                x, size = _stacked(batch, dimensions), batch.num_rows
                deviations = np.repeat(np.array(centre.deviations(x), object), kept)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(size), kept))), "component": pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), size)),
                    "n": pa.array(np.full(size * kept, n)), "deviation": pa.array([int(d) for d in deviations], pa.decimal128(38, 0)),
                    "whitened": pa.array((centre.centred(x) @ scaled).ravel()), "explained": pa.array(np.tile(explained, size)),
                    "identity_error": pa.array(np.full(size * kept, error))})

    return rows.mapInArrow(coordinates, schema)
