"""Whitening of embeddings: directions by falling variance, scaled so that each has variance one.

The centred vectors are the rows of a tall matrix X. Each pass over them adds up the Gram matrix of its columns and takes
the Cholesky factor R of it; solving with R makes the columns more nearly orthogonal for the next pass. The first factors are
shifted, so that they exist even if columns nearly depend on each other. The product of all factors is the triangular
factor of X itself, and its singular values and vectors are those of X. Only sums and Gram matrices, whose
size depends on the length of a vector alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries become whole numbers, ``floor(SCALE * entry) + OFFSET``, so that sums are exact in any order. Beyond LARGEST they stay there.
SCALE, OFFSET, LARGEST = 64, 1_000_000, 1 << 40
#: Share of the total variance that is added to every column in a shifted pass, for each column.
SHIFT = 1e-13


class Whitening(NamedTuple):
    """What :func:`fit_whitening` finds: count and sums of the vectors, unit directions as rows with their variances,
    the variance of all directions, and the largest entry by which the covariance of the outcome misses the identity."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0


def whole_numbers(vectors: pa.ListArray, length: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole-number entries of the usable vectors, by length. Only those of ``length``, if given."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    entries = vectors.flatten().to_numpy(zero_copy_only=False)  # nulls become NaN
    starts = np.cumsum(lengths) - lengths
    for size in np.unique(lengths[lengths > 0]) if length is None else [length]:
        rows = np.flatnonzero(lengths == size)
        found = entries[starts[rows][:, None] + np.arange(size)]
        usable = np.isfinite(found).all(axis=1)
        yield rows[usable], np.clip(np.floor(SCALE * found[usable]), -LARGEST, LARGEST).astype(np.int64) + OFFSET


def deviations(numbers: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n`` times each vector less the sums: exact, and as Python integers where 64 bits could not hold their squares."""
    means = [s // n for s in sums]
    centred = numbers - np.array(means, np.int64)
    rest = [s - n * m for s, m in zip(sums, means, strict=True)]
    if len(centred) and (int(np.abs(centred).max()) + 1) ** 2 * n * n * len(sums) >= 1 << 63:
        return centred.astype(object) * n - np.array(rest, object)
    return centred * n - np.array(rest, np.int64)


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, column by column."""
    result = np.empty_like(rows)
    for column in range(rows.shape[1]):
        result[:, column] = (rows[:, column] - result[:, :column] @ factor[:column, column]) / factor[column, column]
    return result


def sums_by_length(embeddings: DataFrame) -> tuple[int, list[int]]:
    """Count and sums of the usable vectors of the most frequent length, the longer one in a tie."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in batches:
            for rows, numbers in whole_numbers(batch.column(0)):
                count, sums = totals.get(numbers.shape[1], (0, 0))
                totals[numbers.shape[1]] = count + len(rows), sums + numbers.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"n": [n for n, _ in totals.values()], "sums": pa.array([s for _, s in totals.values()], pa.list_(pa.int64()))})

    partial = embeddings.select("embedding").mapInArrow(added, "n long, sums array<long>")
    entries = partial.select("n", F.size("sums").alias("length"), F.posexplode("sums")).groupBy("length", "pos").agg(
        F.sum("n").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"))
    lengths = entries.groupBy("length").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("pos", "sum"))).alias("sums"))
    found = lengths.agg(F.max(F.struct("n", "length", "sums")).alias("most")).first()["most"]
    return (found["n"], [int(entry["sum"]) for entry in found["sums"]]) if found and found["n"] else (0, [])


def gram_matrix(embeddings: DataFrame, n: int, sums: list[int], change: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all centred vectors, changed to ``width`` columns, of their products with themselves."""
    upper = np.triu_indices(width)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for _, numbers in whole_numbers(batch.column(0), len(sums)):
                rows = change(deviations(numbers, n, sums).astype(float) / n)
                total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"products": [total[upper]]})

    partial = embeddings.select("embedding").mapInArrow(added, "products array<double>")
    entries = partial.select(F.posexplode("products")).groupBy("pos").agg(F.sum("col").alias("sum")).collect()
    gram = np.zeros((width, width))
    for place, value in entries:
        gram[upper[0][place], upper[1][place]] = gram[upper[1][place], upper[0][place]] = value
    return gram


def fit_whitening(embeddings: DataFrame, most: int = 32) -> Whitening:
    """Directions of the column ``embedding``, up to ``most`` by falling variance.

    Vectors that are null or empty, hold null, NaN or infinite entries, or are not of the most frequent length take no part.
    Directions in which the vectors don't vary are left out, so a table without two different vectors has none.
    """
    n, sums = sums_by_length(embeddings)
    width, factors, flat = len(sums), [], 0

    def orthogonal(rows: np.ndarray) -> np.ndarray:
        for factor in factors:
            rows = solved(rows, factor)
        return rows

    for shifted in (True, True, False) if n else ():
        gram = gram_matrix(embeddings, n, sums, orthogonal, width)
        if not gram.any():
            break
        if shifted:
            gram += np.eye(width) * (SHIFT * width * np.trace(gram))
        else:  # by now columns are of length one, or next to nothing where the vectors don't vary
            sizes, vectors = np.linalg.eigh(gram)
            still = vectors[:, sizes < 1e-4]
            flat, gram = still.shape[1], gram + still @ still.T
        factors = [*factors, np.linalg.cholesky(gram).T]
    if not factors:
        return Whitening(n, sums, np.zeros((0, width)), np.zeros(0), 0.0)
    triangle = np.eye(width)
    for factor in factors:
        triangle = factor @ triangle
    _, sizes, directions = np.linalg.svd(triangle)
    kept = min(most, width - flat)
    found = Whitening(n, sums, directions[:kept], sizes[:kept] ** 2 / n, float((sizes[:width - flat] ** 2).sum() / n))
    covariance = gram_matrix(embeddings, n, sums, lambda rows: projected(rows, found), kept) / n
    return found._replace(identity_error=float(np.abs(covariance - np.eye(kept)).max()))


def projected(rows: np.ndarray, found: Whitening) -> np.ndarray:
    """Centred vectors on the directions found, with variance one."""
    return rows @ found.directions.T / np.sqrt(found.variances)


def whiten(embeddings: DataFrame, found: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` of every usable vector.

    ``deviation`` is the squared length of n times the vector less the sums, exact and without fraction. ``whitened``
    has one entry for each direction. Repeated rows and null ids stay.
    """

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, numbers in whole_numbers(batch.column(1), len(found.sums)) if found.n else ():
                apart = deviations(numbers, found.n, found.sums)
                squares = pa.array((apart * apart).sum(axis=1).tolist(), pa.decimal128(38, 0))
                whitened = projected(apart.astype(float) / found.n, found)
                lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1], whitened.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), squares, lists], ["vec_id", "deviation", "whitened"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return embeddings.select("vec_id", "embedding").mapInArrow(applied, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def whitening_report(embeddings: DataFrame, most: int = 32) -> DataFrame:
    """One row for each usable vector and direction, numbered from 1, with the share of the variance that it explains.

    ``deviation`` is null where 64 bits can't hold it. Other cases are as in :func:`fit_whitening` and :func:`whiten`.
    """
    found = fit_whitening(embeddings, most)
    explained = F.array(*map(F.lit, (found.variances / found.total).tolist())) if len(found.variances) else F.array().cast("array<double>")
    rows = whiten(embeddings, found).select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("pos", "whitened"))
    return rows.select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("pos")).alias("explained"), F.lit(found.identity_error).alias("identity_error"))
