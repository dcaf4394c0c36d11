"""Output tables of the snow studies. Each function writes its table and returns it as read back from storage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from curbcast.sources.published import publish


def publish_daily_features(daily_df: DataFrame, output_dir: str) -> DataFrame:
    return publish(
        daily_df.sortWithinPartitions("weather_date"), f"{output_dir}/daily_features"
    )


def publish_monthly_totals(monthly_df: DataFrame, output_dir: str) -> DataFrame:
    return publish(
        monthly_df.orderBy("month_start"), f"{output_dir}/monthly_requests_and_snowfall"
    )


def publish_weather_correlations(
    correlations_df: DataFrame, output_dir: str
) -> DataFrame:
    return publish(
        correlations_df.orderBy("strength_rank"), f"{output_dir}/weather_correlations"
    )


def publish_poisson_effects(effects_df: DataFrame, output_dir: str) -> DataFrame:
    return publish(
        effects_df.orderBy(desc("coefficient_per_sd"), "feature"),
        f"{output_dir}/poisson_effects",
    )


def publish_permutation_importances(
    importances_df: DataFrame, output_dir: str
) -> DataFrame:
    return publish(
        importances_df.orderBy(desc("importance_mae"), "feature"),
        f"{output_dir}/demand_importances",
    )


def publish_impurity_importances(
    importances_df: DataFrame, output_dir: str
) -> DataFrame:
    return publish(
        importances_df.orderBy("importance_rank"),
        f"{output_dir}/high_demand_importances",
    )
