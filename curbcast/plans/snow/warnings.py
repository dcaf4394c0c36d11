"""Per-site early warnings from the citywide weather-only alarm models. No site-level request data is required."""

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, lit

from curbcast.functions.dates import TRAIN, VALIDATION, in_split
from curbcast.functions.numeric import sigmoid
from curbcast.operators.classification import build_score_curve, with_tally_columns
from curbcast.operators.forest import Forest, ForestParams
from curbcast.operators.glm import LinearModel
from curbcast.operators.scaling import Scaler, fit_scaler
from curbcast.operators.selection import union_by_name
from curbcast.operators.thresholds import select_best_thresholds
from curbcast.plans.snow.alarms import search_alarm_forest, search_alarm_logistic
from curbcast.plans.snow.daily import WEATHER_FEATURES, with_daily_features
from curbcast.plans.snow.days import (
    prepare_model_days,
    filter_season_days,
    with_demand_labels,
)
from curbcast.session import in_parallel, materialize, create_small_df
from curbcast.settings import SEED
from curbcast.sources.published import PublishedTable
from curbcast.sources.tables import MEASURE_COLUMNS

FEATURE_SET = "weather_only"
LOGISTIC_NAME = f"logistic_{FEATURE_SET}"
FOREST_NAME = f"random_forest_{FEATURE_SET}"
SITE_DAY_KEYS = ("site_id", "weather_date")

MODELS_SCHEMA = (
    "model_name string, threshold double, centers array<double>, spreads array<double>, "
    "linear struct<intercept: double, coefficients: array<double>, objective: double>, "
    "forest struct<folder: string, max_depth: int, min_samples_leaf: int>"
)
WARNINGS_SCHEMA = "site_id bigint, weather_date date, model_name string, probability double, threshold double"


def train_and_save_alarm_models(
    daily_df: DataFrame, model_dir: str, seed: int = SEED
) -> None:
    """Tune both models on citywide data and save those with a decision threshold, along with the fitted scaler."""
    spark = daily_df.sparkSession
    days_df = with_demand_labels(prepare_model_days(daily_df))
    logistic_result, forest_result, scaler = in_parallel(
        spark,
        [
            lambda: search_alarm_logistic(days_df, FEATURE_SET),
            lambda: search_alarm_forest(days_df, FEATURE_SET, seed=seed),
            lambda: fit_scaler(
                _with_weather_vector(
                    filter_season_days(daily_df).filter(in_split(TRAIN))
                ),
                "features",
            ),
        ],
    )
    scores_by_model = {
        LOGISTIC_NAME: logistic_result.scores.filter("chosen"),
        FOREST_NAME: forest_result.scores,
    }
    scores_df = union_by_name(
        df.withColumn("model_name", lit(name)) for name, df in scores_by_model.items()
    )
    curve_df = build_score_curve(
        with_tally_columns(
            scores_df.filter(in_split(VALIDATION)), "high_demand", "probability"
        ),
        ["model_name"],
    )
    thresholds = dict(select_best_thresholds(curve_df, ["model_name"]).collect())

    models = {}
    if LOGISTIC_NAME in thresholds:
        models[LOGISTIC_NAME] = vars(logistic_result.model), None
    if FOREST_NAME in thresholds:
        forest_subdir = f"forest-{uuid.uuid4().hex}"
        forest_result.forest.save(f"{model_dir}/{forest_subdir}")
        models[FOREST_NAME] = None, (forest_subdir, *forest_result.forest.setting)
    rows = [
        (name, thresholds[name], scaler.centers, scaler.spreads, *model)
        for name, model in models.items()
    ]
    _get_models_table(spark, model_dir).replace(
        create_small_df(spark, rows, MODELS_SCHEMA)
    )


def site_warnings(site_weather_df: DataFrame, model_dir: str) -> DataFrame:
    """Score each site's snow-season days with every saved model, returning the high-demand `probability` and `warning` flag."""
    spark = site_weather_df.sparkSession
    features_df = with_daily_features(
        site_weather_df.select(*SITE_DAY_KEYS, *MEASURE_COLUMNS),
        ["site_id"],
        lags_cross_gaps=False,
    )
    days_df = materialize(
        _with_weather_vector(features_df.filter("snow_season")).select(
            *SITE_DAY_KEYS, "features"
        )
    )
    scored_dfs = (
        _predict_probabilities(days_df, model_row, model_dir).withColumns(
            {
                "model_name": lit(model_row.model_name),
                "threshold": lit(model_row.threshold),
            }
        )
        for model_row in _get_models_table(spark, model_dir).read().collect()
    )
    warnings_df = union_by_name(
        [create_small_df(spark, [], WARNINGS_SCHEMA), *scored_dfs]
    )
    return warnings_df.withColumn("warning", col("probability") >= col("threshold"))


def _get_models_table(spark: SparkSession, model_dir: str) -> PublishedTable:
    return PublishedTable(spark, f"{model_dir}/alarms", MODELS_SCHEMA, "json")


def _with_weather_vector(days_df: DataFrame) -> DataFrame:
    return days_df.withColumn(
        "features", array(*WEATHER_FEATURES).cast("array<double>")
    )


def _predict_probabilities(
    days_df: DataFrame, model_row: Row, model_dir: str
) -> DataFrame:
    days_df = days_df.withColumn(
        "features", Scaler(model_row.centers, model_row.spreads).standardise("features")
    )
    if model_row.linear:
        return days_df.select(
            *SITE_DAY_KEYS,
            sigmoid(LinearModel(*model_row.linear).predictor("features")).alias(
                "probability"
            ),
        )
    forest_subdir, *params = model_row.forest
    forest = Forest.load(
        days_df.sparkSession, f"{model_dir}/{forest_subdir}", ForestParams(*params)
    )
    return forest.predict(days_df).withColumnRenamed("prediction", "probability")
