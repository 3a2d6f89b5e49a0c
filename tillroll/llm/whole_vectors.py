"""Embeddings as whole numbers, in runs of many vectors: what exact clustering and exact codes work on."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components must stay below this after scaling, so that squared distances are exact in 64-bit numbers and in doubles.
LARGEST_COMPONENT = 1 << 22


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """`vec_id`, `label` (as text, null without such a column) and `embedding` of vectors without null or non-finite components."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    label = F.col("label").cast("string") if "label" in embeddings.columns else F.lit(None).cast("string")
    columns = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), label.alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    return columns.where(F.coalesce(finite, F.lit(False)))


def floor_scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component; raises ValueError where results would not be exact."""
    scaled = np.floor(scale * np.asarray(vectors, np.float64))
    if scaled.size and np.abs(scaled).max() >= LARGEST_COMPONENT:
        raise ValueError(f"vector components times {scale} must stay below {LARGEST_COMPONENT}")
    return scaled.astype(np.int64)


def vector_runs(batches: Iterable[pa.RecordBatch], scale: int, run_size: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of `run_size` rows or, at a task's end, fewer, each with its vectors as a matrix of whole numbers."""
    waiting, rows = [], 0

    def run() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(waiting).combine_chunks()
        values = table.column("embedding").combine_chunks().flatten().to_numpy()
        return table.drop_columns("embedding"), floor_scaled(values.reshape(len(table), -1), scale)

    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, run_size - rows)
            batch = batch.slice(part.num_rows)
            waiting.append(part)
            rows += part.num_rows
            if rows == run_size:
                yield run()
                waiting, rows = [], 0
    if rows:
        yield run()


def one_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """All values as the one list of a one-row column."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))
