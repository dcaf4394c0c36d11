"""Prepare the input data for the demand models. The scaler and label threshold are fitted on the training split only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, percentile

from curbcast.functions.dates import TRAIN, in_split, split_name_for_year
from curbcast.functions.numeric import ceil_with_tolerance
from curbcast.operators.scaling import fit_scaler
from curbcast.plans.snow.daily import MODEL_FEATURES
from curbcast.session import materialize
from curbcast.settings import TEST_YEAR

# A day is labelled high-demand if its request count is at or above this quantile of the training split.
HIGH_DEMAND_QUANTILE = 0.95


def filter_season_days(daily_df: DataFrame, test_year: int = TEST_YEAR) -> DataFrame:
    """Filter to snow-season rows and add `split_name`, dropping rows that belong to no split."""
    return (
        daily_df.filter("snow_season")
        .withColumn("split_name", split_name_for_year("year", test_year))
        .dropna(subset="split_name")
    )


def build_feature_vector() -> Column:
    return array(*MODEL_FEATURES).cast("array<double>")


def prepare_model_days(daily_df: DataFrame, test_year: int = TEST_YEAR) -> DataFrame:
    """Return snow-season days with a standardised `features` array, or no rows if the training split is empty."""
    days_df = filter_season_days(daily_df, test_year)
    days_df = materialize(
        days_df.select(
            "weather_date",
            "split_name",
            "request_count",
            build_feature_vector().alias("features"),
        )
    )
    scaler = fit_scaler(days_df.filter(in_split(TRAIN)), "features")
    return days_df.withColumn("features", scaler.standardise("features")).filter(
        lit(bool(scaler.centers))
    )


def demand_threshold(days_df: DataFrame) -> int | None:
    """Return the minimum request count for a high-demand day, or None if the training split is empty."""
    quantile = percentile("request_count", HIGH_DEMAND_QUANTILE)
    return days_df.filter(in_split(TRAIN)).agg(ceil_with_tolerance(quantile)).first()[0]


def with_demand_labels(days_df: DataFrame) -> DataFrame:
    """Add `demand_threshold` and the `high_demand` label. The result is empty if the training split is empty."""
    return (
        days_df.withColumn(
            "demand_threshold", lit(demand_threshold(days_df)).cast("bigint")
        )
        .withColumn(
            "high_demand", (col("request_count") >= col("demand_threshold")).cast("int")
        )
        .filter(col("high_demand").isNotNull())
    )


def build_demand_labels(daily_df: DataFrame) -> DataFrame:
    return with_demand_labels(
        materialize(
            filter_season_days(daily_df).select(
                "weather_date", "split_name", "request_count"
            )
        )
    )
