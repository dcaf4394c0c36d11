"""Daily time series helpers. Each series has one row per day, so the date range bounds the window partition size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    datediff,
    explode,
    expr,
    lag,
    lit,
    row_number,
    sequence,
    trunc,
    unix_date,
)


def _date_ordered_window(date_col: str, keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(unix_date(date_col))


def lag_rows(value_col: str, offset: int, date_col: str, keys: Sequence[str]) -> Column:
    """Return the value from `offset` rows earlier in the series, regardless of date gaps."""
    return lag(value_col, offset).over(_date_ordered_window(date_col, keys))


def has_contiguous_history(days: int, date_col: str, keys: Sequence[str]) -> Column:
    """Check whether the series has a row for each of the `days` calendar days before the current row."""
    return datediff(date_col, lag_rows(date_col, days, date_col, keys)).eqNullSafe(days)


def trailing_sum(
    value_col: str, days: int, date_col: str, keys: Sequence[str]
) -> Column:
    """Sum the non-null values over the last `days` calendar days, including the current row's date."""
    return F.sum(value_col).over(
        _date_ordered_window(date_col, keys).rangeBetween(1 - days, Window.currentRow)
    )


def leading_sum(
    value_col: str, days: int, date_col: str, keys: Sequence[str]
) -> Column:
    """Sum the non-null values over the next `days` calendar days, excluding the current row's date."""
    return F.sum(value_col).over(
        _date_ordered_window(date_col, keys).rangeBetween(1, days)
    )


def consecutive_days_group_id(date_col: str, keys: Sequence[str]) -> Column:
    """Return an ID for each run of consecutive days within a series (gaps and islands)."""
    return unix_date(date_col) - row_number().over(_date_ordered_window(date_col, keys))


def fill_missing_months(
    monthly_df: DataFrame,
    keys: Sequence[str],
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Return a row per series for every `month_start` from `start` to `end`, filling missing values with 0.

    The bounds default to each series' first and last month.
    """
    start = F.min("month_start") if start is None else start
    end = F.max("month_start") if end is None else end
    month_diff = expr("12 * (year(last) - year(first)) + month(last) - month(first)")
    date_spine = (
        monthly_df.groupBy(*keys)
        .agg(start.alias("first"), end.alias("last"))
        .select(*keys, "first", explode(sequence(lit(0), month_diff)).alias("step"))
        .select(*keys, add_months(trunc("first", "month"), "step").alias("month_start"))
    )
    value_cols = [name for name in monthly_df.columns if name not in date_spine.columns]
    return date_spine.join(monthly_df, date_spine.columns, "left").fillna(0, value_cols)
