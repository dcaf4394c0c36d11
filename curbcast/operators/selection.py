"""Per-group row selection (latest record, top N) and unions of DataFrames with different schemas."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, first, max_by, row_number, struct


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by `order_cols`. Nulls sort first.

    The aggregation combines on the map side, so even a heavily skewed key shuffles only one row per task.
    It also works on streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_record = max_by(struct(*value_cols), struct(*order_cols))
    return (
        df.groupBy(*keys)
        .agg(latest_record.alias("winner"))
        .select(*keys, "winner.*")
        .select(df.columns)
    )


def row_number_per_group(keys: Sequence[str], *order_by: Column | str) -> Column:
    """Return the 1-based row number within each group. Use for groups of bounded size, such as a model's candidates."""
    return row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `rank_col`.

    Spark applies the limit in every task before the shuffle, so groups may be of any size.
    """
    return df.withColumn(rank_col, row_number_per_group(keys, *order_by)).filter(
        col(rank_col) <= n
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_on_keys(dfs: Iterable[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge the columns of DataFrames that each have one row per key, using a single aggregation instead of joins."""
    union_df = union_by_name(dfs)
    value_cols = [name for name in union_df.columns if name not in keys]
    return union_df.groupBy(*keys).agg(
        *(first(name, ignorenulls=True).alias(name) for name in value_cols)
    )
