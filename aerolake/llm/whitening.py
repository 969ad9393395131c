"""Whiten vectors: uncorrelated components of equal variance, the strongest first.

Components are counted in steps of 1/64, as whole numbers, so that sums over
any number of rows are exact.  One pass takes these sums, a second the
covariance of what is left after the mean is gone, and a third measures the
covariance of the result.  Tasks hand on one small matrix each, cut into
single numbers, and Spark adds them up by place.  Only the finished matrix
reaches the driver; its size depends on the vectors' length alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.spectrum import leading_components
from aerolake.llm.tables import stored

COMPONENTS = 32
STEPS_PER_UNIT = 64
SHIFT = 1_000_000
# Components beyond this many steps count as this many, so that sums fit 64 bits.
MOST_STEPS = 2**31
# Directions with less variance than this share of the largest are constant up to rounding.
LEAST_VARIANCE = 1e-11
ROWS = 4096

RESULT = """vec_id {id}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"""


@dataclass
class Fit:
    """What all vectors of one length have in common."""

    n: int
    sums: np.ndarray
    values: np.ndarray | None = None
    components: np.ndarray | None = None
    explained: np.ndarray | None = None
    identity_error: float = 0.0

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exactly."""
        return steps * self.n - self.sums

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        """Distances from the mean along each component, in standard deviations; NaN where nothing varies."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.values > LEAST_VARIANCE * self.values.max(initial=0), 1 / np.sqrt(self.values), np.nan)
            return (self.centred(steps) / self.n) @ self.components.T * scale


def in_steps(vectors: DataFrame, vector: str) -> DataFrame:
    """(vec_id, size, steps) of each vector that has finite components only."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    near = lambda x: F.greatest(F.least(x * STEPS_PER_UNIT, F.lit(float(MOST_STEPS))), F.lit(-float(MOST_STEPS)))
    steps = F.transform(values, lambda x: F.floor(near(x)).cast("long") + SHIFT)
    return vectors.where(finite & (F.size(vector) > 0)).select("vec_id", F.size(vector).alias("size"), steps.alias("steps"))


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """The rows of each length, at most ``ROWS`` at a time, and their steps as a matrix."""
    for size in pc.unique(batch.column("size")).to_pylist():
        rows = batch.filter(pc.equal(batch.column("size"), size))
        for at in range(0, rows.num_rows, ROWS):
            part = rows.slice(at, ROWS)
            yield part, size, part.column("steps").flatten().to_numpy().reshape(-1, size)


def _added_up(rows: DataFrame, summed: Callable[[int, np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """For each length, the sum over all rows of the arrays that ``summed`` returns for some of them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for _, size, steps in _matrices(batch):
                totals[size] = totals.get(size, 0) + summed(size, steps)
        for size, total in totals.items():
            places = np.arange(total.size, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, size, np.int32)), pa.array(places), pa.array(total.ravel())], ["size", "place", "total"])

    sums = rows.select("size", "steps").mapInArrow(partial, f"size int, place long, total {kind}").groupBy("size", "place").agg(F.sum("total").alias("total"))
    found = sums.toArrow().sort_by([("size", "ascending"), ("place", "ascending")])
    sizes, totals = (found.column(c).to_numpy() for c in ("size", "total"))
    return {int(size): totals[sizes == size] for size in np.unique(sizes)}


def _square(upper: np.ndarray, size: int) -> np.ndarray:
    """A symmetric matrix from the numbers on and above its diagonal."""
    square = np.zeros((size, size))
    square[np.triu_indices(size)] = upper
    return square + np.triu(square, 1).T


def fit_whitening(rows: DataFrame, most: int = COMPONENTS) -> dict[int, Fit]:
    """A ``Fit`` for each length of vectors in ``rows``, which are ``in_steps``."""
    counted = _added_up(rows, lambda size, steps: np.append(steps.sum(axis=0), len(steps)), "long")
    fits = {size: Fit(int(total[-1]), total[:-1]) for size, total in counted.items()}

    def products(size: int, steps: np.ndarray) -> np.ndarray:
        away = fits[size].centred(steps) / fits[size].n
        return (away.T @ away)[np.triu_indices(size)]

    for size, total in _added_up(rows, products, "double").items():
        covariance = _square(total / fits[size].n, size)
        fits[size].values, fits[size].components = leading_components(covariance, most)
        fits[size].explained = fits[size].values / (np.trace(covariance) or 1.0)

    def whitened_products(size: int, steps: np.ndarray) -> np.ndarray:
        white = np.nan_to_num(fits[size].whitened(steps))
        return (white.T @ white)[np.triu_indices(white.shape[1])]

    for size, total in _added_up(rows, whitened_products, "double").items():
        varies = fits[size].values > LEAST_VARIANCE * fits[size].values.max()
        error = _square(total / fits[size].n, len(varies)) - np.diag(varies.astype(float))
        fits[size].identity_error = float(np.abs(error).max())
    return fits


def _square_sums(numbers: np.ndarray) -> pa.Array:
    """The sum of squares of each row of whole numbers, exactly."""
    if np.square(numbers.astype(float)).sum(axis=1).max(initial=0) < 2**62:
        return pa.array(np.square(numbers).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(x * x for x in row)) for row in numbers.tolist()], pa.decimal128(38, 0))


def whiten_vectors(vectors: DataFrame, vector: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """Each vector's whitened components, at most ``most`` of them.

    A component c counts as floor(64 c) + 1,000,000.  Columns: vec_id;
    component (from 1, by falling variance); n (how many vectors were fitted);
    deviation (the sum over dimensions of the squares of n times a vector's
    distance from the mean, exactly); whitened; explained (the component's
    share of all variance); identity_error (how far the covariance of
    ``whitened`` is from the identity, at most).

    Vectors that are NULL, empty, or hold NULL or non-finite components are
    left out.  Vectors of another length lie in another space and are fitted
    by themselves.  Repeated rows count each time.  Where vectors don't vary,
    ``whitened`` is NULL and ``explained`` 0.
    """
    rows = stored(in_steps(vectors, vector), "whitening")
    fits = fit_whitening(rows, most)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, size, steps in _matrices(batch):
                fit = fits[size]
                white = fit.whitened(steps)
                row, number = (x.ravel() for x in np.indices(white.shape))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("vec_id").take(pa.array(row)), pa.array((number + 1).astype(np.int32)), pa.array(np.full(len(row), fit.n)),
                        _square_sums(fit.centred(steps)).take(pa.array(row)), pa.array(white.ravel(), mask=np.isnan(white.ravel())),
                        pa.array(fit.explained[number]), pa.array(np.full(len(row), fit.identity_error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.mapInArrow(whiten, RESULT.format(id=rows.schema["vec_id"].dataType.simpleString()))
