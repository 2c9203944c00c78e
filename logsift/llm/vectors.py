"""Steps that the operators on embeddings share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """True for a vector that is not null and has no null, NaN or infinite entry."""
    largest = F.lit(np.finfo(np.float64).max.item())
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) <= largest, F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def matrix(column: pa.Array, dtype: type = np.int64) -> np.ndarray:
    """A column of lists of one length as a matrix, one row each."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def reduced(
    df: DataFrame,
    part: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ways: int = 16,
) -> np.ndarray | None:
    """One small array made of a whole table.

    ``part`` turns the rows of one task into an array and ``merge`` joins two.
    The arrays of all tasks are joined in ``ways`` tasks, so the driver gets at
    most that many, however many tasks read the table.  No rows give None.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = part(batches)
        if found is not None:
            yield batch(found)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for found in batches:
            for row in found.to_pylist():
                array = restored(row)
                total = array if total is None else merge(total, array)
        if total is not None:
            yield batch(total)

    def batch(array: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"columns": [array.shape[1]], "kind": [array.dtype.str], "cells": [array.tobytes()]})

    def restored(row) -> np.ndarray:
        return np.frombuffer(bytes(row["cells"]), row["kind"]).reshape(-1, row["columns"])

    schema = "columns BIGINT, kind STRING, cells BINARY"
    rows = df.mapInArrow(summed, schema).repartition(ways).mapInArrow(joined, schema).collect()
    total = None
    for row in sorted(rows, key=lambda r: bytes(r["cells"])):
        total = restored(row) if total is None else merge(total, restored(row))
    return total
