"""Whitening embeddings on their leading components, found by Golub-Kahan-Lanczos bidiagonalisation.

Only products with the centred table of embeddings touch all rows.  A left vector u of the bidiagonalisation has one
entry per row, but is always the table times a short vector, so the short one is kept and u is recomputed where it is
needed.  One pass over the rows thus gives Xv, X'u and the products of u with all earlier left vectors, against which
it is orthogonalised in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migaudit.llm.stages import write_and_free
from migaudit.llm.vectors import is_finite, lengths, matrix
from migaudit.session import new_run_dir
from migaudit.sources.tables import read_table

COMPONENTS = 4
# Components become whole numbers of this many steps per unit, so that equal vectors and sums are exact.
STEPS = 256
# Relative size of what counts as zero, and of the error left in a component.
_ZERO, _EXACT = 1e-12, 1e-14

_RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"


@dataclass
class Whitening:
    """What :func:`fit_whitening` learned: exact count and sums, and the leading components with their variances."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``x``."""
        return (x - self.mean) @ self.directions / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Squared distances of the rows from the mean, times the square of ``n``, in whole numbers of any size."""
        most = max(int(np.abs(x).max(initial=1)), 1)
        number = np.int64 if most * max(max(map(abs, self.sums)), most) * x.shape[1] < 2**62 else object
        x, sums = x.astype(number), np.array(self.sums, number)
        square_of_sums = sum(s * s for s in self.sums)
        return [self.n**2 * int(a) - 2 * self.n * int(b) + square_of_sums
                for a, b in zip((x * x).sum(axis=1), x @ sums, strict=True)]


def _whole(column: pa.Array, width: int) -> np.ndarray:
    return np.floor(STEPS * matrix(column, width)).astype(np.int64)


def _keys(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for x in _whole(batch.column("embedding"), width)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["x"])
    return keys


def _stacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One binary value for the vectors of a batch, which later passes read as a matrix."""
    for batch in batches:
        if len(batch):
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(batch.column("x").to_pylist())], pa.binary())], ["x"])


def _summed(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], number: str) -> list:
    """Sums over all blocks of the values that ``part`` computes from a block's matrix, added up by Spark."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(np.frombuffer(x, np.int64).reshape(-1, width))
                    for batch in batches for x in batch.column("x").to_pylist())
        if isinstance(total, np.ndarray):
            values = pa.array(total) if number == "double" else pa.array(map(Decimal, total.tolist()), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), values], ["i", "value"])
    sums = blocks.mapInArrow(add, f"i int, value {number}").groupBy("i").agg(F.sum("value").alias("value"))
    return [r.value for r in sorted(sums.collect())]


def _leading(products: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, float]], width: int,
             wanted: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The leading right singular vectors (as columns) and squared singular values of the table behind ``products``.

    ``products(short)`` gives, for u = X * (last column of ``short``), the products of u with X * (each column of
    ``short``), then X'u, and the sum of squares of X.  The search ends when the wanted vectors are exact and what is
    left of that sum is too small to hide another one as large, or when the whole space is searched.
    """
    random = np.random.default_rng(1)

    def across(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - basis @ (basis.T @ v)
        return v

    right, left, images = (np.empty((width, 0)) for _ in range(3))
    v, beta, bidiagonal = random.normal(size=width), 0.0, np.zeros((width, width))
    for k in range(width):
        right = np.column_stack([right, v / np.linalg.norm(v)])
        short = right[:, k] - left @ (images.T @ right[:, k])
        inner, image, total = products(np.column_stack([left, short]))
        short, image = short - left @ inner[:k], image - images @ inner[:k]
        alpha = np.sqrt(max(inner[k] - (inner[:k]**2).sum(), 0))
        nothing = alpha <= _ZERO * np.sqrt(total)
        left = np.column_stack([left, 0 * short if nothing else short / alpha])
        images = np.column_stack([images, 0 * image if nothing else image / alpha])
        bidiagonal[k, k] = 0 if nothing else alpha
        if k:
            bidiagonal[k - 1, k] = beta

        v = across(images[:, k] - bidiagonal[k, k] * right[:, k], right)
        beta = np.linalg.norm(v)
        if beta <= _ZERO * np.sqrt(total):
            # The space reached so far is complete; go on from a new direction, as equal variances hide each other.
            v, beta = across(random.normal(size=width), right), 0.0
        u, s, vt = np.linalg.svd(bidiagonal[:k + 1, :k + 1])
        if k + 1 >= wanted and total - (s**2).sum() <= s[wanted - 1]**2 and (
                beta * np.abs(u[k, :wanted]) <= _EXACT * s[0]).all():
            break
    return right @ vt[:wanted].T, s[:wanted]**2, total


def fit_whitening(blocks: DataFrame, width: int, wanted: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from matrices of distinct vectors; without any variance there is none."""
    n, *sums = map(int, _summed(blocks, width, lambda x: np.append(len(x), x.sum(axis=0)), "decimal(38,0)"))
    mean = np.array([s / n for s in sums])

    def products(short: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        def part(x: np.ndarray) -> np.ndarray:
            x = x - mean
            projected = x @ short
            u = projected[:, -1]
            return np.concatenate([projected.T @ u, x.T @ u, [np.einsum("ij,ij", x, x)]])
        sums = np.array(_summed(blocks, width, part, "double"))
        return sums[:short.shape[1]], sums[short.shape[1]:-1], sums[-1]

    directions, squares, total = _leading(products, width, min(wanted, width))
    some = squares > _ZERO * total
    if not some.any():
        return None
    return Whitening(n, sums, directions[:, some], squares[some] / n, total / n)


def _identity_error(blocks: DataFrame, width: int, whitening: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity, in its worst entry."""
    def part(x: np.ndarray) -> np.ndarray:
        white = whitening.apply(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])
    sums = np.array(_summed(blocks, width, part, "double")) / whitening.n
    count = len(whitening.variances)
    covariance = sums[count:].reshape(count, count) - np.outer(sums[:count], sums[:count])
    return float(np.abs(covariance - np.eye(count)).max())


def _apply(whitening: Whitening, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    count = len(whitening.variances)
    explained = whitening.variances / whitening.total_variance

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole(batch.column("embedding"), width)
            deviations = pa.array(map(Decimal, whitening.deviations(x)), pa.decimal128(38, 0))
            rows = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(rows), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array([whitening.n] * len(rows), pa.int64()), deviations.take(rows),
                pa.array(whitening.apply(x).ravel()), pa.array(np.tile(explained, len(x)))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained"])
    return apply


def whitened_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector of ``embeddings(vec_id, embedding)`` on the leading components, scaled to a variance of 1.

    Columns: ``vec_id``, ``component`` from 1, ``n`` (distinct vectors), ``deviation`` (squared distance from the mean
    times the square of ``n``, exact), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (see :func:`_identity_error`).  Vectors are first rounded down to whole steps of 1/``STEPS``, and
    every distinct one counts once in means and variances.

    Vectors that are null, empty or hold a null or infinite component give no rows.  Vectors of another length are
    whitened by themselves.  Components without variance are left out, so a table of equal vectors gives no rows.
    Repeated rows and null ids are kept; other columns are ignored.
    """
    folder = new_run_dir(embeddings.sparkSession, "whitening")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(is_finite(F.col("embedding")))
    result = embeddings.sparkSession.createDataFrame([], f"{_RESULT}, identity_error double")
    for width in lengths(rows):
        same_length = rows.where(F.size("embedding") == width)
        distinct = same_length.select("embedding").mapInArrow(_keys(width), "x binary").distinct()
        blocks = write_and_free(distinct.mapInArrow(_stacked, "x binary"), f"{folder}/{width}").persist(
            StorageLevel.MEMORY_AND_DISK)
        whitening = fit_whitening(blocks, width, components)
        if whitening is not None:
            error = _identity_error(blocks, width, whitening)
            result = result.unionByName(same_length.mapInArrow(_apply(whitening, width), _RESULT).withColumn(
                "identity_error", F.lit(error)))
        blocks.unpersist()
    return result


def whitened_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """All rows of ``embeddings`` whitened; a deviation too large for a long is null."""
    return whitened_embeddings(read_table(spark, root, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))
