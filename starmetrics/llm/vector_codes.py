"""Vectors as short codes: each part of a vector is replaced by the number of a codebook entry.

The search for a part's nearest entry follows LAESA: distances from every part to a few fixed
pivots are computed once and stored. In each round the pivots' distances to the entries then
give a lower bound for every part and entry (the two can't be nearer than their distances to a
pivot differ). The entry with the least bound is measured first, and only entries whose bound
is no greater than that are measured at all, in whole numbers, so the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.staging import Staged
from starmetrics.llm.vectors import as_matrix, longest, matrix_sum, usable_vectors
from starmetrics.sources.tables import read_table

SCALE = 256        # entries become floor(SCALE * entry)
PARTS = 16
ENTRIES = 64       # of each part's codebook, at most
ROUNDS = 2
PIVOTS = 3
SLICE = 4096       # vectors whose bounds are held at a time


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries that lie far from each other: each is the farthest from those before it."""
    chosen = [0]
    nearest = ((entries - entries[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((entries - entries[chosen[-1]]) ** 2).sum(axis=1))
    return entries[chosen]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """From each point to each pivot."""
    return np.sqrt(((points[:, None, :] - pivots[None, :, :]) ** 2).sum(axis=2).astype(np.float64)).astype(np.float32)


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point (the first of equally near ones), and its squared distance."""
    from_entries = distances(entries, pivots)
    bound = np.abs(to_pivots[:, 0, None] - from_entries[:, 0])
    for k in range(1, len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, k, None] - from_entries[:, k]), out=bound)
    first = bound.argmin(axis=1)
    radius = np.sqrt(((points - entries[first]) ** 2).sum(axis=1).astype(np.float64))
    # Stored distances are rounded; this much more room keeps every entry that might be as near.
    room = 1e-6 * (to_pivots.max(initial=0) + from_entries.max(initial=0))
    point, entry = np.nonzero(bound <= (radius * (1 + 1e-6) + room)[:, None])
    squared = ((points[point] - entries[entry]) ** 2).sum(axis=1)
    starts = np.searchsorted(point, np.arange(len(points)))
    least = np.minimum.reduceat(squared, starts) if len(points) else squared
    at = np.flatnonzero(squared == np.repeat(least, np.diff(np.append(starts, len(point)))))
    return entry[at[np.searchsorted(point[at], np.arange(len(points)))]], least


def _assign(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    """For slices of a batch with numbers and pivot distances: first row, numbers by part,
    chosen entries and squared distances."""
    parts, _, size = codebooks.shape
    numbers = as_matrix(batch.column("numbers"), parts * size).astype(np.int64).reshape(-1, parts, size)
    stored = as_matrix(batch.column("to_pivots"), parts * pivots.shape[1]).astype(np.float32)
    stored = stored.reshape(-1, parts, pivots.shape[1])
    for at in range(0, len(numbers), SLICE):
        rows = slice(at, at + SLICE)
        found = [nearest_entries(numbers[rows, p], stored[rows, p], codebooks[p], pivots[p]) for p in range(parts)]
        yield at, numbers[rows], np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _with_numbers(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Whole numbers of each vector, and the distances of its parts to their pivots."""
    parts, count, size = pivots.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(SCALE * as_matrix(batch.column(2), parts * size)).astype(np.int64)
            points = x.reshape(-1, parts, size)
            far = np.stack([distances(points[:, p], pivots[p]) for p in range(parts)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), _lists(x.astype(np.int32)), _lists(far.reshape(len(x), -1))],
                ["vec_id", "label", "numbers", "to_pivots"])

    return vectors.mapInArrow(rows, "vec_id long, label int, numbers array<int>, to_pivots array<float>")


def _lists(matrix: np.ndarray) -> pa.Array:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, pa.array(matrix.ravel()))


def _replaced(rows: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Codebooks whose used entries are the floored means of their parts."""
    parts, entries, size = codebooks.shape

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((parts * entries, size + 1), np.int64)
        for _, numbers, chosen, _ in _assign(batch, codebooks, pivots):
            cell = (chosen + np.arange(parts) * entries).ravel()
            for k in range(size):
                total[:, k] += np.bincount(cell, numbers[:, :, k].ravel(), len(total)).astype(np.int64)
            total[:, size] += np.bincount(cell, minlength=len(total))
        return total

    total = matrix_sum(rows.select("numbers", "to_pivots"), (parts * entries, size + 1), sums, "long")
    total = total.reshape(parts, entries, size + 1)
    count = total[:, :, size:]
    return np.where(count > 0, total[:, :, :size] // np.maximum(count, 1), codebooks)


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """A code of two hex digits a part for each usable vector, and how far it is from the vector.

    Each part's codebook starts as that part of the vectors with the smallest ids (ties: by
    their entries; null ids last), fewer in a smaller table. Each round gives every part its
    nearest entry and replaces entries by their parts' floored means.

    Rows whose vector is null or holds a null or non-finite entry are left out. Vectors shorter
    than the longest, or than a multiple of ``parts``, count as ending in zeros. Repeated rows
    keep rows of their own. Null labels form a group. No usable vector gives no rows.
    """
    staged = Staged(vectors.sparkSession, "vector-codes")
    usable = usable_vectors(vectors.select("vec_id", "label", "embedding"))
    size = max(1, -(-longest(usable) // parts))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).toArrow()
    start = np.floor(SCALE * as_matrix(first.column(0), parts * size)).astype(np.int64) if first.num_rows else (
        np.zeros((1, parts * size), np.int64))
    codebooks = start.reshape(-1, parts, size).transpose(1, 0, 2).copy()
    few = [choose_pivots(book) for book in codebooks]
    pivots = np.stack(few)
    rows = staged.save(_with_numbers(usable, pivots), "numbers")
    for _ in range(rounds):
        codebooks = _replaced(rows, codebooks, pivots)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, numbers, chosen, squared in _assign(batch, codebooks, pivots):
                n = len(numbers)
                digits = pa.array([row.tobytes() for row in chosen.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").slice(at, n), batch.column("label").slice(at, n), digits,
                     pa.array(squared.sum(axis=1))], ["vec_id", "label", "code", "error"])

    coded = staged.save(rows.mapInArrow(codes, "vec_id long, label int, code binary, error long"), "codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    written = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(written).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all stored embeddings."""
    return vector_codes(read_table(spark, tables_dir, "embeddings"))
