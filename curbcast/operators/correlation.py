"""Spearman correlation. Tied values get their average rank; the result is null if either column is constant.

Ranks are mean-centred, so they are exact multiples of 0.5 (all 0 for a constant column) and the correlation
reduces to three sums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    expr,
    lit,
    posexplode,
    rint,
    sqrt,
    try_divide,
    when,
)

from curbcast.operators.lookup import salted_join
from curbcast.operators.running import with_running_totals, window_totals
from curbcast.session import materialize

# Features are rounded to this many decimals before ranking, so floating-point error does not break ties between sums.
TIE_DECIMALS = 6


def centred_rank(value_col: str, keys: Sequence[str]) -> Column:
    """Return each value's average rank minus the group's mean rank, preserving nulls. For groups of bounded size."""
    ordered_window = Window.partitionBy(*keys).orderBy(asc_nulls_last(value_col))
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_below = F.rank().over(ordered_window) - 1
    count_above = count(value_col).over(full_window) - count(value_col).over(
        ordered_window
    )
    return when(col(value_col).isNotNull(), (count_below - count_above) / 2)


def frequency_weighted_rank(value_col: str, keys: Sequence[str]) -> Column:
    """Like `centred_rank`, but for a frequency table with one row per distinct value and its count in `rows`."""
    return _rank_from_totals(
        **window_totals(Window.partitionBy(*keys).orderBy(value_col), ["rows"])
    )


def _rank_from_totals(running_rows: Column, total_rows: Column) -> Column:
    return running_rows - (col("rows") + total_rows) / 2


def pearson_from_sums(
    sum_products: Column, left_sum_squares: Column, right_sum_squares: Column
) -> Column:
    """Compute the Pearson correlation from the sums of products and squares of centred values."""
    return try_divide(sum_products, sqrt(left_sum_squares * right_sum_squares))


def feature_correlations(
    series_df: DataFrame,
    keys: Sequence[str],
    feature_cols: Sequence[str],
    target_col: str,
) -> DataFrame:
    """Compute each feature's `spearman_rho` with the target, and the number of `days`, per daily series.

    The data stays partitioned by series, and duplicate feature values are aggregated before sorting.
    """
    exploded_values = posexplode(array(*feature_cols).cast("array<double>")).alias(
        "position", "value"
    )
    ranked_df = series_df.withColumn(
        "other_rank", centred_rank(target_col, keys)
    ).select(*keys, "other_rank", exploded_values)
    rounded_df = ranked_df.withColumns(
        {"value": rint(col("value") * 10**TIE_DECIMALS), "rows": lit(1)}
    )
    return (
        _aggregate_ranks_by_value(rounded_df, [*keys, "position"], "value")
        .withColumn("rank", frequency_weighted_rank("value", [*keys, "position"]))
        .groupBy(*keys, "position")
        .agg(F.sum("rows").alias("days"), _spearman_rho())
        .select(
            *keys,
            lit(list(feature_cols))[col("position")].alias("feature"),
            "days",
            "spearman_rho"
        )
    )


def compute_spearman(
    df: DataFrame, keys: Sequence[str], coarse: str, fine: str
) -> DataFrame:
    """Compute `row_count` and the exact `spearman_rho` of two columns, for groups of any size.

    Only distinct values are ranked. The ranks of `fine` are joined to the distinct pairs and summed per value
    of `coarse`, which therefore needs no join. Pass the lower-cardinality column, such as a count, as `coarse`.
    """
    rank = _rank_from_totals(col("running_rows"), col("total_rows"))
    pair_counts_df = materialize(
        df.groupBy(*keys, coarse, fine).agg(count("*").alias("rows"))
    )
    fine_counts_df = pair_counts_df.groupBy(*keys, fine).agg(
        F.sum("rows").alias("rows")
    )
    fine_ranks_df = with_running_totals(fine_counts_df, keys, fine, ["rows"]).select(
        *keys, fine, rank.alias("other_rank")
    )
    coarse_sums_df = _aggregate_ranks_by_value(
        salted_join(pair_counts_df, fine_ranks_df, [*keys, fine]), keys, coarse
    )
    return (
        with_running_totals(coarse_sums_df, keys, coarse, ["rows"])
        .withColumn("rank", rank)
        .groupBy(*keys)
        .agg(F.sum("rows").alias("row_count"), _spearman_rho())
    )


def _aggregate_ranks_by_value(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Sum `rows`, the other column's ranks and its squared ranks for each distinct value of `value_col`."""
    return df.groupBy(*keys, value_col).agg(
        expr("sum(rows) AS rows"),
        expr("sum(rows * other_rank) AS other_ranks"),
        expr("sum(rows * other_rank * other_rank) AS other_squares"),
    )


def _spearman_rho() -> Column:
    """Aggregate the output of `_aggregate_ranks_by_value`, with each value's `rank` added, to Spearman's rho."""
    sum_products = expr("sum(rank * other_ranks)")
    sum_squares = expr("sum(rows * rank * rank)")
    return pearson_from_sums(sum_products, sum_squares, F.sum("other_squares")).alias(
        "spearman_rho"
    )
