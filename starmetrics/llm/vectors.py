"""Vector columns as numpy matrices, and sums over all their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole numbers made of larger entries could not be squared and summed in 64 bits.
LARGEST = float(2 ** 20)


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is there and holds only finite numbers (of less than ``LARGEST`` in size)."""
    return vectors.where(F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)))


def longest(vectors: DataFrame, column: str = "embedding") -> int:
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row of doubles for each vector; shorter vectors end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) == len(column) * width:
        return flat.reshape(len(column), width)
    sizes = np.diff(column.offsets.to_numpy())
    row = np.repeat(np.arange(len(column)), sizes)
    matrix = np.zeros((len(column), width))
    matrix[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return matrix


def matrix_sum(rows: DataFrame, shape: tuple[int, int], part: Callable[[pa.RecordBatch], np.ndarray],
               kind: str = "double") -> np.ndarray:
    """The sum of the matrices that ``part`` makes of batches of ``rows``.

    Each task adds up its own batches, and Spark adds up the tasks, so the caller gets one
    matrix whatever the number of rows. ``kind`` long gives exact sums of whole numbers.
    """
    dtype = np.int64 if kind == "long" else np.float64

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            if batch.num_rows:
                total += part(batch).astype(dtype)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["cell", "total"])

    summed = np.zeros(shape[0] * shape[1], dtype)
    for cell, total in (rows.mapInArrow(totals, f"cell long, total {kind}")
                        .groupBy("cell").agg(F.sum("total")).collect()):
        summed[cell] = total
    return summed.reshape(shape)
