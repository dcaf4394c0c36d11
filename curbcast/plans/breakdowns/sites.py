"""Snow demand per weather site. Sites are independent, so each job needs only one shuffle by site."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from curbcast.functions.dates import split_name_for_year
from curbcast.operators.correlation import feature_correlations
from curbcast.operators.glm import evaluate_poisson_per_series
from curbcast.operators.selection import row_number_per_group
from curbcast.plans.snow.counts import POISSON_ALPHAS
from curbcast.plans.snow.daily import WEATHER_FEATURES, daily_features
from curbcast.plans.snow.days import build_feature_vector, filter_season_days
from curbcast.settings import ANALYSIS_WINDOW

# Each backtest year must be preceded by a validation year and at least two training years.
BACKTEST_YEARS = ANALYSIS_WINDOW.years[3:]


def map_counts_to_sites(
    community_counts_df: DataFrame, communities_df: DataFrame
) -> DataFrame:
    """Add each community's `site_id` to the counts. Rows without a matching community are dropped."""
    return community_counts_df.join(
        communities_df.select("comm_code", "site_id"), "comm_code"
    )


def build_site_features(
    site_weather_df: DataFrame, site_counts_df: DataFrame
) -> DataFrame:
    """Build the daily feature table for each site. Lags are calendar-day offsets, not row offsets."""
    return daily_features(
        site_weather_df, site_counts_df, ["site_id"], lags_cross_gaps=False
    )


def compute_site_correlations(site_daily_df: DataFrame) -> DataFrame:
    return feature_correlations(
        site_daily_df.filter("snow_season"),
        ["site_id"],
        WEATHER_FEATURES,
        "request_count",
    )


def evaluate_site_poisson_models(site_daily_df: DataFrame) -> DataFrame:
    """Compute held-out errors of each site's Poisson model per alpha. `chosen` flags the lowest validation MAE."""
    return _tune_and_evaluate(filter_season_days(site_daily_df), ["site_id"])


def run_site_backtest(site_daily_df: DataFrame) -> DataFrame:
    """Compute errors per site and `test_year`, using a model fitted and tuned only on earlier years."""
    days_df = filter_season_days(site_daily_df).withColumn(
        "test_year", explode(lit(list(BACKTEST_YEARS)))
    )
    days_df = days_df.withColumn(
        "split_name", split_name_for_year("year", col("test_year"))
    ).dropna(subset="split_name")
    return (
        _tune_and_evaluate(days_df, ["site_id", "test_year"])
        .filter("chosen")
        .drop("chosen")
    )


def _tune_and_evaluate(days_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    examples_df = days_df.withColumns(
        {"features": build_feature_vector(), "label": col("request_count")}
    )
    errors_df = evaluate_poisson_per_series(examples_df, group_cols, POISSON_ALPHAS)
    return errors_df.withColumn(
        "chosen", row_number_per_group(group_cols, "validation_mae", "alpha") == 1
    )
