"""Helpers for running NumPy on bounded batches of a DataFrame while Spark partitions the work and merges results."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from curbcast.session import materialize

ROWS_PER_TASK = 30_000
# With more tasks than this, partial sums are merged in a shuffle instead of being collected to the driver.
MAX_COLLECTED_SUBTOTALS = 16
# Dense partial sums are also merged in a shuffle if their combined cell count exceeds this limit.
MAX_COLLECTED_CELLS = 2**14
# Dense arrays are serialized as rows of this many cells, with one index per row.
CELLS_PER_STRIP = 16

# Sparse representation of a flat array: (indices, values).
SparseCells = tuple[np.ndarray, np.ndarray]


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def repartition_and_materialize(frame: DataFrame, row_count: int) -> DataFrame:
    """Repartition the DataFrame according to its row count and materialize it for repeated passes.

    Partitioning and sort order depend only on row values, so a seeded fit is independent of the input order.
    """
    num_partitions = max(math.ceil(row_count / ROWS_PER_TASK), 1)
    hashed_df = frame.withColumn("_fingerprint", xxhash64(*frame.columns))
    sorted_df = hashed_df.repartition(
        num_partitions, "_fingerprint"
    ).sortWithinPartitions("_fingerprint")
    return materialize(sorted_df.select(frame.columns))


def sum_over_batches(
    materialized_df: DataFrame,
    stats_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `stats_fn(batch)` over all batches of a materialized DataFrame.

    Unless the array is small, it is summed on the executors, so the driver collects one copy for any task count.
    """
    size = math.prod(shape)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Sequence[np.ndarray]:
        values = sum(map(stats_fn, batches), np.zeros(shape)).ravel()
        chunks = np.pad(values, (0, -size % CELLS_PER_STRIP)).reshape(
            -1, CELLS_PER_STRIP
        )
        nonzero_indices = np.flatnonzero(chunks.any(axis=1))
        return nonzero_indices, *chunks[nonzero_indices].T

    max_collected = min(
        max(MAX_COLLECTED_CELLS // max(size, 1), 1), MAX_COLLECTED_SUBTOTALS
    )
    indices, *columns = _sum_subtotals(
        materialized_df, sum_batches, CELLS_PER_STRIP, max_collected
    )
    total = np.column_stack(
        [
            np.bincount(indices, column, block_count(size, CELLS_PER_STRIP))
            for column in columns
        ]
    )
    return total.ravel()[:size].reshape(shape)


def sum_sparse_over_batches(
    materialized_df: DataFrame, stats_fn: Callable[[pa.RecordBatch], SparseCells]
) -> SparseCells:
    """Sparse version of `sum_over_batches`. The returned indices are unique and sorted in ascending order."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> SparseCells:
        total = np.empty(0, np.int64), np.empty(0)
        for indices, values in map(stats_fn, batches):
            total = _sum_duplicate_cells(
                np.append(total[0], indices), np.append(total[1], values)
            )
        return total

    return _sum_duplicate_cells(
        *_sum_subtotals(materialized_df, sum_batches, 1, MAX_COLLECTED_SUBTOTALS)
    )


def _sum_duplicate_cells(indices: np.ndarray, values: np.ndarray) -> SparseCells:
    codes, unique_indices = pd.factorize(indices, sort=True)
    return unique_indices, np.bincount(codes, values).astype(float)


def _sum_subtotals(
    materialized_df: DataFrame,
    subtotal_fn: Callable[[Iterator[pa.RecordBatch]], Sequence[np.ndarray]],
    width: int,
    max_collected: int,
) -> list[np.ndarray]:
    """Collect an index column and `width` value columns. With up to `max_collected` tasks, indices may repeat."""
    value_cols = [f"amount_{i}" for i in range(width)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            list(subtotal_fn(batch for batch in batches if batch.num_rows)),
            ["number", *value_cols],
        )

    subtotals = materialized_df.mapInArrow(
        sum_partition,
        ", ".join(["number bigint", *(f"{name} double" for name in value_cols)]),
    )
    if materialized_df.rdd.getNumPartitions() > max_collected:
        subtotals = subtotals.groupBy("number").sum(*value_cols)
    return [column.to_numpy() for column in subtotals.toArrow().columns]


def block_count(row_count: int, rows_per_block: int) -> int:
    return max(math.ceil(row_count / rows_per_block), 1)


def hash_block_id(num_blocks: int, *key_cols: Column | str) -> Column:
    """Hash the key columns to a block ID in [0, num_blocks). Distinct keys are distributed evenly."""
    return pmod(xxhash64(*key_cols), lit(num_blocks)).cast("int")


def apply_to_blocks(
    frame: DataFrame,
    num_blocks: int,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply `func` to the rows of each `block`, an ID in [0, num_blocks). Each block runs in its own task."""
    return (
        frame.repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInPandas(func, schema)
    )
