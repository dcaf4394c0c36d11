"""Build the daily table of weather, snow request counts and derived features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from curbcast.functions.dates import calendar_features, month_start, seasonal_features
from curbcast.operators.correlation import feature_correlations
from curbcast.operators.selection import row_number_per_group
from curbcast.operators.series import (
    fill_missing_months,
    has_contiguous_history,
    lag_rows,
)
from curbcast.sources.tables import CONTINUOUS_MEASURE_COLUMNS, MEASURE_COLUMNS

LAGGED_MEASURES = ("snowfall_sum", "precipitation_sum", "temperature_2m_mean")
LAGS = (1, 2, 3)

# Input features of the demand models, in feature vector order.
WEATHER_FEATURES = (
    *CONTINUOUS_MEASURE_COLUMNS,
    "freeze_thaw",
    "snowfall_sum_lag1",
    "snowfall_sum_lag2",
    "snowfall_sum_lag3",
    "precipitation_sum_lag1",
    "temperature_2m_mean_lag1",
    "snowfall_3day",
    "precipitation_3day",
)
CALENDAR_FEATURES = ("month_sin", "month_cos", "doy_sin", "doy_cos", "weekend", "trend")
MODEL_FEATURES = (*WEATHER_FEATURES, *CALENDAR_FEATURES)


def with_request_counts(
    weather_df: DataFrame, counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join each series' daily `request_count` to its weather rows, filling missing counts with 0.

    `counts_df` must contain the key columns, `request_day` and `request_count`, and may be at a finer grain.
    """
    grouped_by_day = counts_df.groupBy(*keys, col("request_day").alias("weather_date"))
    daily_counts_df = grouped_by_day.agg(F.sum("request_count").alias("request_count"))
    return weather_df.join(daily_counts_df, [*keys, "weather_date"], "left").fillna(
        0, "request_count"
    )


def daily_features(
    weather_df: DataFrame,
    counts_df: DataFrame,
    keys: Sequence[str],
    lags_cross_gaps: bool,
) -> DataFrame:
    """Join request counts to the daily weather and apply `with_daily_features`."""
    days_df = with_request_counts(
        weather_df.select(*keys, "weather_date", *MEASURE_COLUMNS), counts_df, keys
    )
    return with_daily_features(days_df, keys, lags_cross_gaps)


def with_daily_features(
    days_df: DataFrame, keys: Sequence[str], lags_cross_gaps: bool
) -> DataFrame:
    """Add derived features per series and `weather_date`, dropping rows with missing measures or lags.

    Lags span missing dates only if `lags_cross_gaps` is true; otherwise the rows just after a gap are dropped.
    """
    date_col = "weather_date"
    crosses_freezing = (col("temperature_2m_min") < 0) & (col("temperature_2m_max") > 0)
    derived_columns = {
        **calendar_features(date_col),
        "freeze_thaw": crosses_freezing.cast("int"),
        **seasonal_features(date_col),
        **{
            f"{name}_lag{lag}": lag_rows(name, lag, date_col, keys)
            for name in LAGGED_MEASURES
            for lag in LAGS
        },
        "has_lags": (
            lit(True)
            if lags_cross_gaps
            else has_contiguous_history(max(LAGS), date_col, keys)
        ),
    }
    three_day_sums = {
        f"{measure}_3day": expr(
            f"{measure}_sum_lag2 + {measure}_sum_lag1 + {measure}_sum"
        )
        for measure in ("snowfall", "precipitation")
    }
    return (
        days_df.withColumns(derived_columns)
        .filter("has_lags")
        .drop("has_lags")
        .withColumns(three_day_sums)
        .dropna()
    )


def build_city_daily_features(
    weather_daily_df: DataFrame, snow_counts_df: DataFrame, lags_cross_gaps: bool = True
) -> DataFrame:
    """Build the citywide daily table as a single series, from city-centre weather and all snow requests."""
    weather_df = weather_daily_df.withColumnRenamed("time", "weather_date")
    return daily_features(weather_df, snow_counts_df, [], lags_cross_gaps)


def compute_monthly_totals(daily_df: DataFrame) -> DataFrame:
    """Aggregate day count, requests and snowfall by calendar month, filling in missing months."""
    monthly_df = daily_df.groupBy(month_start("weather_date").alias("month_start")).agg(
        count("*").alias("days"),
        F.sum("request_count").alias("requests"),
        F.sum("snowfall_sum").alias("snowfall"),
    )
    return fill_missing_months(monthly_df, [])


def weather_correlations(daily_df: DataFrame) -> DataFrame:
    """Rank the weather features by absolute Spearman correlation with snow-season request counts."""
    correlations_df = feature_correlations(
        daily_df.filter("snow_season"), [], WEATHER_FEATURES, "request_count"
    )
    strength_rank = row_number_per_group(
        [], F.abs("spearman_rho").desc_nulls_last(), "feature"
    )
    return correlations_df.select(
        "feature", "spearman_rho", strength_rank.alias("strength_rank")
    )
