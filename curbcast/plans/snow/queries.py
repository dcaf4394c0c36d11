"""Snow demand jobs over the input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from curbcast.operators.selection import union_by_name
from curbcast.plans.ingest.extracts import (
    CENTRE_WEATHER,
    SNOW_DAILY,
    count_daily_snow_requests,
)
from curbcast.plans.ingest.run import publish_extracts
from curbcast.plans.ingest.weather import parse_responses, get_latest_site_weather
from curbcast.plans.snow import tables
from curbcast.plans.snow.alarms import (
    FEATURE_SETS,
    impurity_importances,
    search_alarm_forest,
    search_alarm_logistic,
)
from curbcast.plans.snow.counts import (
    DAY_COLUMNS,
    compute_permutation_importances,
    tune_demand_forest,
    tune_poisson,
    seasonal_baseline,
)
from curbcast.plans.snow.daily import (
    MODEL_FEATURES,
    build_city_daily_features,
    compute_monthly_totals,
    weather_correlations,
)
from curbcast.plans.snow.days import (
    build_demand_labels,
    prepare_model_days,
    filter_season_days,
    with_demand_labels,
)
from curbcast.plans.snow.studies import run_alarm_study, run_count_study
from curbcast.plans.snow.warnings import site_warnings, train_and_save_alarm_models
from curbcast.session import in_parallel, materialize, new_scratch_path
from curbcast.sources.published import publish
from curbcast.sources.tables import read_table


def _load_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    load_table = partial(read_table, spark, data_dir)
    snow_counts_df = count_daily_snow_requests(
        load_table("service_requests"), load_table("snow_services")
    )
    return build_city_daily_features(load_table("weather_daily"), snow_counts_df)


def _load_daily_features_via_extracts(
    spark: SparkSession, data_dir: str, extract_dir: str
) -> DataFrame:
    publish_extracts(
        spark, data_dir, extract_dir, [SNOW_DAILY, CENTRE_WEATHER], keep_finished=False
    )
    weather_df = CENTRE_WEATHER.read(spark, extract_dir)
    snow_counts_df = SNOW_DAILY.read(spark, extract_dir)
    return materialize(build_city_daily_features(weather_df, snow_counts_df))


def _load_labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_demand_labels(prepare_model_days(_load_daily_features(spark, data_dir)))


def snow_daily_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the daily table of weather, snow request counts, calendar, lag and rolling features."""
    return tables.publish_daily_features(
        _load_daily_features(spark, data_dir), output_dir or new_scratch_path(spark)
    )


def monthly_requests_and_snowfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals of snow requests and snowfall, with missing months filled in."""
    return compute_monthly_totals(_load_daily_features(spark, data_dir))


def snow_weather_correlations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the weather features ranked by their Spearman correlation with daily snow requests."""
    correlations_df = weather_correlations(_load_daily_features(spark, data_dir))
    return tables.publish_weather_correlations(
        correlations_df, output_dir or new_scratch_path(spark)
    )


def snow_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the snow-season days by year and standardise the 24 model features using training statistics."""
    feature_columns = (
        get("features", index).alias(name) for index, name in enumerate(MODEL_FEATURES)
    )
    return prepare_model_days(_load_daily_features(spark, data_dir)).select(
        *DAY_COLUMNS, *feature_columns
    )


def seasonal_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each snow-season day of the test year as its month's mean request count in the training years."""
    return seasonal_baseline(
        filter_season_days(_load_daily_features(spark, data_dir))
    ).drop("split_name")


def poisson_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularised Poisson regressions of the daily request count and select alpha on the validation year."""
    return tune_poisson(
        prepare_model_days(_load_daily_features(spark, data_dir))
    ).candidates


def poisson_demand_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each feature's multiplicative effect on expected requests, per standard deviation, in the best Poisson model."""
    effects_df = tune_poisson(
        prepare_model_days(_load_daily_features(spark, data_dir))
    ).effects
    return tables.publish_poisson_effects(
        effects_df, output_dir or new_scratch_path(spark)
    )


def forest_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a random forest on weather and calendar features and predict every snow-season day's request count."""
    return tune_demand_forest(
        prepare_model_days(_load_daily_features(spark, data_dir))
    ).forecast


def demand_permutation_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the demand forest's permutation importances, measured as the increase in test MAE."""
    days_df = prepare_model_days(_load_daily_features(spark, data_dir))
    importances_df = compute_permutation_importances(
        days_df, tune_demand_forest(days_df).forest
    )
    return tables.publish_permutation_importances(
        importances_df, output_dir or new_scratch_path(spark)
    )


def high_demand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the snow-season days whose request count is at or above the training split's 95th percentile."""
    return build_demand_labels(_load_daily_features(spark, data_dir))


def high_demand_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score days for high demand with class-balanced logistic models, using the full and weather-only feature sets."""
    days_df = _load_labelled_days(spark, data_dir)
    search_results = in_parallel(
        spark, (partial(search_alarm_logistic, days_df, name) for name in FEATURE_SETS)
    )
    return union_by_name(result.scores for result in search_results)


def high_demand_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score days for high demand with class-balanced random forests, using the full and weather-only feature sets."""
    days_df = _load_labelled_days(spark, data_dir)
    search_results = in_parallel(
        spark, (partial(search_alarm_forest, days_df, name) for name in FEATURE_SETS)
    )
    return union_by_name(result.scores for result in search_results)


def high_demand_impurity_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the features ranked by their share of the impurity reduction in the high-demand forest."""
    importances_df = impurity_importances(
        spark, search_alarm_forest(_load_labelled_days(spark, data_dir), "all").forest
    )
    return tables.publish_impurity_importances(
        importances_df, output_dir or new_scratch_path(spark)
    )


def snow_demand_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the count study from its extracts: compare three models on the test year and publish the supporting tables."""
    output_dir = output_dir or new_scratch_path(spark)
    return run_count_study(
        _load_daily_features_via_extracts(spark, data_dir, f"{output_dir}/extracts"),
        output_dir,
    ).metrics


def high_demand_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the alarm study from its extracts: compare four high-demand classifiers on the test year."""
    output_dir = output_dir or new_scratch_path(spark)
    return run_alarm_study(
        _load_daily_features_via_extracts(spark, data_dir, f"{output_dir}/extracts"),
        output_dir,
    ).metrics


def site_weather_warnings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the weather-only alarm models, then use them to flag likely high-demand days at each site."""
    output_dir = output_dir or new_scratch_path(spark)
    train_and_save_alarm_models(
        materialize(_load_daily_features(spark, data_dir)), f"{output_dir}/models"
    )
    weather_df = get_latest_site_weather(
        parse_responses(read_table(spark, data_dir, "weather_responses"))
    )
    return publish(
        site_warnings(weather_df, f"{output_dir}/models"),
        f"{output_dir}/site_warnings",
        "parquet",
    )
