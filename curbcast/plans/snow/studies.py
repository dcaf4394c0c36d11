"""The two snow studies: fit all models, evaluate them on the test year and publish the supporting tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, concat_ws, count, lit, nullif

from curbcast.functions.dates import TEST, in_split
from curbcast.operators.classification import with_tally_columns
from curbcast.operators.regression import ERROR_METRICS, error_metrics
from curbcast.operators.selection import union_by_name
from curbcast.operators.thresholds import HOLDOUT_METRICS, evaluate_on_holdout
from curbcast.plans.snow import tables
from curbcast.plans.snow.alarms import (
    FEATURE_SETS,
    impurity_importances,
    search_alarm_forest,
    search_alarm_logistic,
)
from curbcast.plans.snow.counts import (
    compute_permutation_importances,
    tune_demand_forest,
    tune_poisson,
    seasonal_baseline,
)
from curbcast.plans.snow.daily import weather_correlations
from curbcast.plans.snow.days import (
    demand_threshold,
    prepare_model_days,
    with_demand_labels,
)
from curbcast.session import in_parallel, materialize
from curbcast.settings import SEED, TEST_YEAR


@dataclass(frozen=True)
class CountStudy:
    metrics: DataFrame
    importances: DataFrame
    correlations: DataFrame


@dataclass(frozen=True)
class AlarmStudy:
    metrics: DataFrame
    importances: DataFrame


def run_count_study(
    daily_df: DataFrame, output_dir: str, seed: int = SEED, test_year: int = TEST_YEAR
) -> CountStudy:
    """Compare a seasonal baseline, a Poisson regression and a random forest at predicting the daily request count."""
    days_df = prepare_model_days(daily_df, test_year)
    forest_result, poisson_result, correlations_df, _ = in_parallel(
        daily_df.sparkSession,
        [
            lambda: tune_demand_forest(days_df, seed=seed),
            lambda: tune_poisson(days_df),
            lambda: tables.publish_weather_correlations(
                weather_correlations(daily_df), output_dir
            ),
            lambda: tables.publish_daily_features(daily_df, output_dir),
        ],
    )
    tables.publish_poisson_effects(poisson_result.effects, output_dir)
    importances_df = tables.publish_permutation_importances(
        compute_permutation_importances(days_df, forest_result.forest, seed), output_dir
    )

    forecasts_by_model = {
        "seasonal_baseline": seasonal_baseline(days_df),
        "poisson": poisson_result.forecast,
        "random_forest": forest_result.forecast,
    }
    param_columns = ["alpha", "max_depth", "min_samples_leaf"]
    metrics_df = (
        union_by_name(
            df.withColumn("model_name", lit(name))
            for name, df in forecasts_by_model.items()
        )
        .filter(in_split(TEST))
        .groupBy("model_name", *param_columns)
        .agg(
            count("*").alias("test_days"), *error_metrics("request_count", "prediction")
        )
        .select("model_name", "test_days", *ERROR_METRICS, *param_columns)
    )
    return CountStudy(materialize(metrics_df), importances_df, correlations_df)


def run_alarm_study(
    daily_df: DataFrame, output_dir: str, seed: int = SEED, test_year: int = TEST_YEAR
) -> AlarmStudy:
    """Compare logistic and forest classifiers, with and without calendar features, at flagging high-demand days."""
    spark = daily_df.sparkSession
    days_df = with_demand_labels(prepare_model_days(daily_df, test_year))
    forest_results, logistic_results = in_parallel(
        spark,
        (
            partial(
                in_parallel,
                spark,
                [
                    partial(search_fn, days_df, feature_set)
                    for feature_set in FEATURE_SETS
                ],
            )
            for search_fn in (
                partial(search_alarm_forest, seed=seed),
                search_alarm_logistic,
            )
        ),
    )
    importances_df = tables.publish_impurity_importances(
        impurity_importances(spark, forest_results[0].forest), output_dir
    )

    def with_model_name(scores_df: DataFrame, model_type: str) -> DataFrame:
        return scores_df.withColumn(
            "model_name",
            concat_ws("_", lit(model_type), nullif("feature_set", lit("all"))),
        )

    best_model_scores = [
        *(
            with_model_name(result.scores.filter("chosen"), "logistic")
            for result in logistic_results
        ),
        *(with_model_name(result.scores, "random_forest") for result in forest_results),
    ]
    scores_df = materialize(union_by_name(best_model_scores))
    param_columns = ["c_value", "max_depth", "min_samples_leaf"]
    test_year = (
        scores_df.filter(in_split(TEST))
        .groupBy("model_name", *param_columns)
        .agg(
            lit(demand_threshold(days_df)).cast("bigint").alias("demand_threshold"),
            count("*").alias("test_days"),
            F.sum("high_demand").alias("test_high_days"),
            avg("high_demand").alias("test_prevalence"),
        )
    )
    holdout_metrics_df = evaluate_on_holdout(
        with_tally_columns(scores_df, "high_demand", "probability"), ["model_name"]
    )
    metrics_df = test_year.join(holdout_metrics_df, "model_name", "left")
    summary_columns = [
        "model_name",
        "demand_threshold",
        "test_days",
        "test_high_days",
        "test_prevalence",
    ]
    return AlarmStudy(
        materialize(
            metrics_df.select(*summary_columns, *HOLDOUT_METRICS, *param_columns)
        ),
        importances_df,
    )
