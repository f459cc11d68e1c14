"""Whitening of embeddings: centred, turned onto the main components and scaled to unit variance.

The components are the leading eigenvectors of the covariance matrix, found by
Chebyshev-filtered subspace iteration. The covariance matrix itself is never formed: each
step passes over the stored vectors and returns its product with a narrow block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Entries are counted in whole steps, so that sums and means are exact.
STEPS_PER_UNIT = 64
#: A vector with a larger entry counts as one with an entry that isn't finite.
LARGEST_ENTRY = 2.0**31
#: A filter may lift the strongest direction over the weakest by this much before others drown in rounding.
MAX_LIFT = 1e8


def in_steps(frame: DataFrame, vector: str) -> DataFrame:
    """`frame` with `steps`, the vector in whole steps, for rows whose entries are all finite.

    Rows whose length isn't the most frequent one (ties: the longer) are left out as well,
    as are empty vectors.
    """
    entry_ok = lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST_ENTRY, F.lit(False))
    usable = frame.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(F.forall(vector, entry_ok))
    lengths = usable.groupBy(F.size(vector).alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return usable.select("*", F.array().cast("array<long>").alias("steps"))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT).cast("long"))
    return usable.where(F.size(vector) == common["length"]).select("*", steps.alias("steps"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of an Arrow list column as a matrix of whole numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass(frozen=True)
class Centre:
    """The exact mean of `n` vectors: a whole part and a remainder to be divided by n."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def subtract_from(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.whole) - self.rest / self.n


def find_centre(vectors: DataFrame, width: int) -> Centre:
    """Mean of the column `steps`."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(width, np.int64), 0
        for batch in batches:
            total += _matrix(batch.column(0), width).sum(axis=0)
            rows += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(width + 1), pa.int32()), pa.array([*total.tolist(), rows])], ["cell", "value"])

    cells = vectors.select("steps").mapInArrow(add_up, "cell int, value long")
    sums = {r["cell"]: int(r["value"]) for r in cells.groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()}
    n = sums[width]
    parts = [divmod(sums[i], n) for i in range(width)]
    return Centre(n, np.array([p[0] for p in parts]), np.array([p[1] for p in parts]))


def covariance_times(vectors: DataFrame, centre: Centre, block: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance matrix times `block`, and the trace of the covariance matrix.

    One pass over the vectors. Tasks send as many numbers as `block` holds, and only their
    sums reach the driver.
    """
    width, columns = block.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, squares = np.zeros((width, columns)), 0.0
        for batch in batches:
            rows = centre.subtract_from(_matrix(batch.column(0), width))
            total += rows.T @ (rows @ block)
            squares += float((rows * rows).sum())
        cells = np.arange(width * columns + 1, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.append(total.ravel(), squares))], ["cell", "value"])

    cells = vectors.select("steps").mapInArrow(multiply, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toPandas().sort_values("cell")["value"].to_numpy() / centre.n
    return found[:-1].reshape(width, columns), float(found[-1])


def lowest_eigenvalue(vectors: DataFrame, centre: Centre, passes: int = 12) -> float:
    """A close lower estimate of the smallest eigenvalue, by Lanczos steps with one vector."""
    width = len(centre.whole)
    basis = np.random.default_rng(1).standard_normal((width, 1))
    basis /= np.linalg.norm(basis)
    products = np.empty((width, 0))
    for _ in range(min(passes, width)):
        products = np.hstack([products, covariance_times(vectors, centre, basis[:, -1:])[0]])
        rest = products[:, -1] - basis @ (basis.T @ products[:, -1])
        rest -= basis @ (basis.T @ rest)
        size = np.linalg.norm(rest)
        if size <= 1e-10 * np.linalg.norm(products[:, -1]) or basis.shape[1] == min(passes, width):
            break
        basis = np.hstack([basis, rest[:, None] / size])
    values, turns = np.linalg.eigh(basis.T @ products)
    error = np.linalg.norm(products @ turns[:, 0] - values[0] * (basis @ turns[:, 0]))
    return max(0.0, float(values[0] - error))


def leading_eigenvectors(vectors: DataFrame, centre: Centre, count: int, tolerance: float = 1e-13) -> tuple[np.ndarray, np.ndarray, float]:
    """Up to `count` eigenvectors of the covariance matrix as columns, their eigenvalues and the trace.

    A block three times as wide as needed goes through a Chebyshev polynomial of the
    covariance matrix that is small on the unwanted spectrum. QR and Rayleigh-Ritz follow.
    This repeats until V q = e q holds for every pair up to `tolerance` times the largest
    eigenvalue, or until rounding stops all progress. Directions without variance are left out.
    """
    width = len(centre.whole)
    block, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(width, 3 * count))))
    floor = lowest_eigenvalue(vectors, centre) if block.shape[1] < width else 0.0
    last = math.inf
    while True:
        product, trace = covariance_times(vectors, centre, block)
        small = block.T @ product
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        block, product = block @ turns, product @ turns
        top = max(values[0], 0.0)
        error = np.abs(product[:, :count] - block[:, :count] * values[:count]).max() if top else 0.0
        if error <= tolerance * top or block.shape[1] == width:
            break
        if error > last / 2 and last <= 1e-10 * top:
            break
        last = error
        middle, half = (values[-1] + floor) / 2, max((values[-1] - floor) / 2, 1e-6 * top)
        degree = max(1, min(12, int(math.acosh(MAX_LIFT) / math.acosh(max((top - middle) / half, 1.01)))))
        before, now = block, (product - middle * block) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (covariance_times(vectors, centre, now)[0] - middle * now) / half - before
        block, _ = np.linalg.qr(now / np.linalg.norm(now, axis=0))
    real = values[:count] > 1e-12 * top * width
    return block[:, :count][:, real], values[:count][real], trace


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation. `identity_error` is the largest difference between the
    covariance of the whitened fit vectors and the identity matrix."""

    centre: Centre
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, frame: DataFrame) -> DataFrame:
        """Add `whitened` (one number for each component) and `deviation` to rows with `steps`.

        `deviation` is the squared distance from the mean, times n squared, in steps: a whole number.
        """
        centre, scaled = self.centre, self.components / np.sqrt(self.eigenvalues)

        @F.pandas_udf("whitened array<double>, squares long, mixed long")
        def project(steps: pd.Series) -> pd.DataFrame:
            rows = np.stack(steps.to_numpy()) if len(steps) else np.zeros((0, len(centre.whole)), np.int64)
            near = rows - centre.whole
            return pd.DataFrame({
                "whitened": list(centre.subtract_from(rows) @ scaled),
                "squares": (near * near).sum(axis=1),
                "mixed": near @ centre.rest,
            })

        whole = lambda value: F.lit(str(value)).cast("decimal(38,0)")
        n, rest = centre.n, sum(int(r) ** 2 for r in centre.rest)
        exact = F.col("_at.squares") * whole(n * n) - F.col("_at.mixed") * whole(2 * n) + whole(rest)
        return frame.withColumn("_at", project("steps")).select(
            *[F.col(f"`{c}`") for c in frame.columns], F.col("_at.whitened").alias("whitened"), exact.cast("decimal(38,0)").alias("deviation")
        )


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on each distinct vector of the column `steps` once; None if there is none."""
    distinct = stored(vectors.select("steps").distinct(), "vectors")
    first = distinct.first()
    if first is None:
        return None
    centre = find_centre(distinct, len(first["steps"]))
    found, values, trace = leading_eigenvectors(distinct, centre, components)
    scaled = found / np.sqrt(values)
    again = scaled.T @ covariance_times(distinct, centre, scaled)[0] if len(values) else np.zeros((0, 0))
    error = float(np.abs(again - np.eye(len(values))).max(initial=0.0))
    return Whitening(centre, found, values, values / trace if trace else values, error)


def whiten(frame: DataFrame, vector: str = "embedding", components: int = 16) -> tuple[DataFrame, Whitening | None]:
    """Rows of `frame` with a usable vector, whitened, and the transformation.

    Repeated vectors count once in the fit, and each of their rows gets a result. One vector
    alone, or equal ones, have no variance: their `whitened` is empty. A table without usable
    vectors gives no rows and no transformation. Columns of `frame` named steps, whitened or
    deviation are replaced.
    """
    rows = in_steps(frame.drop("steps", "whitened", "deviation"), vector)
    model = fit_whitening(rows, components)
    if model is None:
        none = rows.select("*", F.array().cast("array<double>").alias("whitened"), F.lit(None).cast("decimal(38,0)").alias("deviation"))
        return none.drop("steps"), None
    return model.apply(rows).drop("steps"), model
