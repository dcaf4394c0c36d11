"""DataFrame helpers for applying Python functions to text columns and aggregating per-partition results."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from curbcast.llm.texts import CHUNK_BYTES, iter_text_chunks
from curbcast.operators.lookup import lookup_join
from curbcast.session import to_struct_type, working_name

# The parallel pre-filter oversamples by a wide enough margin that the final sample doesn't come up short.
OVERSAMPLING_FACTOR = 2
OVERSAMPLING_EXTRA_ROWS = 100


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to [0, 1). The mapping is monotonically non-decreasing."""
    return shiftright(hash_value, 11) / 2.0**53 + 0.5


def pack_rows(df: DataFrame, *exposed_cols: str) -> DataFrame:
    """Pack each row into a `row` struct next to `exposed_cols`, so operator output can't overwrite input columns."""
    return df.select(struct("*").alias("row"), *exposed_cols)


def unpack_rows(df: DataFrame) -> DataFrame:
    return df.select("row.*")


def with_text_columns(
    df: DataFrame,
    text_col: str,
    func: Callable[[list[str]], Iterable[tuple]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `func`, which takes a chunk of texts and returns one tuple per text.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    struct_type = to_struct_type(schema)
    arrow_type = to_arrow_type(struct_type)

    @arrow_udf(struct_type)
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for chunk in iter_text_chunks(texts, chunk_bytes)
                for row in func(chunk)
            ],
            arrow_type,
        )

    result_col = working_name("result")
    # Mark the UDF nondeterministic, or Catalyst would inline it into a downstream filter and evaluate it twice.
    result_df = df.withColumn(
        result_col, compute.asNondeterministic()(col(text_col).cast("string"))
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in struct_type.names}
    ).drop(result_col)


def sum_over_partitions(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Compute one array per partition and sum them in a shuffle, so the driver collects only the total."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = partition_func(batches).ravel()
        indices = np.flatnonzero(values)
        yield pa.record_batch({"cell": indices, "amount": values[indices]})

    totals_df = (
        df.mapInArrow(emit_nonzero_entries, "cell bigint, amount double")
        .groupBy("cell")
        .sum("amount")
    )
    indices, values = (column.to_numpy() for column in totals_df.toArrow().columns)
    return np.bincount(indices, values, math.prod(shape)).reshape(shape)


def count_buckets(
    df: DataFrame,
    text_col: str,
    bucket_func: Callable[[list[str]], np.ndarray],
    num_buckets: int,
) -> np.ndarray:
    """Return a histogram of the bucket ids, in [0, `num_buckets`), that `bucket_func` produces over all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(num_buckets)
        for batch in batches:
            for chunk in iter_text_chunks(batch.column(0)):
                np.add.at(counts, bucket_func(chunk), 1.0)
        return counts

    return sum_over_partitions(
        df.select(col(text_col).cast("string")), count_partition, (num_buckets,)
    )


def sample_per_label(
    df: DataFrame, label_col: str, key_col: str, max_rows: int
) -> DataFrame:
    """Sample the `max_rows` distinct keys with the lowest hashes per label, returning label, key and 1-based `rank`.

    Null labels and keys are dropped. Each label is first downsampled to about twice `max_rows`, which bounds the
    size of each window partition.
    """
    pairs_df = df.select(label_col, key_col).dropna()
    oversampled_rows = OVERSAMPLING_FACTOR * max_rows + OVERSAMPLING_EXTRA_ROWS
    fractions_df = pairs_df.groupBy(label_col).agg(
        (oversampled_rows / approx_count_distinct(key_col)).alias("share")
    )
    sample_hash = hash_to_unit_interval(xxhash64(key_col, lit("sample")))
    candidates_df = (
        lookup_join(pairs_df, fractions_df, [label_col])
        .where(sample_hash < col("share"))
        .select(label_col, key_col)
        .distinct()
    )
    ranked_df = candidates_df.withColumn(
        "rank",
        row_number().over(Window.partitionBy(label_col).orderBy(sample_hash, key_col)),
    )
    return ranked_df.where(col("rank") <= max_rows)
