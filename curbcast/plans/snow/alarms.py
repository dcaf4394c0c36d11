"""Classifiers for high-demand days, trained on all features and on weather features only.

Comparing the two feature sets shows whether a model relies on weather or only on calendar effects.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    posexplode,
    try_divide,
    when,
)

from curbcast.functions.dates import TRAIN, VALIDATION, in_split
from curbcast.functions.numeric import sigmoid
from curbcast.operators.forest import (
    Forest,
    ForestParamGrid,
    forest_prediction,
    predict_with_forests,
    grow_forests,
    hyperparameter_columns,
)
from curbcast.operators.glm import LOGISTIC, LinearModel, fit_linear_models
from curbcast.operators.tuning import average_precisions, argmax_first
from curbcast.plans.snow.daily import MODEL_FEATURES, WEATHER_FEATURES
from curbcast.session import create_small_df
from curbcast.settings import SEED

# Each feature set is a prefix of the feature vector.
FEATURE_SETS = {"all": MODEL_FEATURES, "weather_only": WEATHER_FEATURES}

# Hyperparameter grids. C is the inverse regularization strength.
LOGISTIC_C_VALUES = (0.05, 0.2, 1.0, 5.0)
ALARM_FOREST_GRID = ForestParamGrid(
    trees=500, depth_limits=(4, 8, None), leaf_sizes=(3, 10, 25), sample_features=True
)

LABEL_COLUMNS = ("weather_date", "split_name", "high_demand")


@dataclass(frozen=True)
class AlarmForestResult:
    """The best forest and its scores for all days.

    If the training data is missing a class, `forest` is None and `scores` is empty.
    """

    forest: Forest | None
    scores: DataFrame


@dataclass(frozen=True)
class AlarmLogisticResult:
    """The best model and each day's `probability` for every C value, with `chosen` flagging the best model's rows."""

    model: LinearModel | None
    scores: DataFrame


def search_alarm_logistic(days: DataFrame, feature_set: str) -> AlarmLogisticResult:
    """Fit a logistic regression for each C value and select the best by validation average precision."""
    features = _slice_features(feature_set)
    penalties = [1 / c_value for c_value in LOGISTIC_C_VALUES]
    models = fit_linear_models(
        _build_balanced_examples(days, features),
        len(FEATURE_SETS[feature_set]),
        LOGISTIC,
        penalties,
    )
    probabilities = array(
        *(sigmoid(model.predictor(features)) for model in models)
    ).cast("array<double>")
    best_index = _get_best_candidate_index(
        days.filter(in_split(VALIDATION)).withColumn("predictions", probabilities)
    )
    scores = days.select(
        *LABEL_COLUMNS, posexplode(probabilities).alias("candidate", "probability")
    ).select(
        lit(feature_set).alias("feature_set"),
        lit(list(LOGISTIC_C_VALUES))[col("candidate")].alias("c_value"),
        *LABEL_COLUMNS,
        "probability",
        (col("candidate") == best_index).alias("chosen"),
    )
    return AlarmLogisticResult(models[best_index] if models else None, scores)


def search_alarm_forest(
    days: DataFrame,
    feature_set: str,
    grid: ForestParamGrid = ALARM_FOREST_GRID,
    seed: int = SEED,
) -> AlarmForestResult:
    """Train a random forest for each grid point and select the best by validation average precision."""
    features = _slice_features(feature_set)
    forests = grow_forests(_build_balanced_examples(days, features), grid, seed)
    examples = days.select(*LABEL_COLUMNS, features.alias("features"))
    validation_predictions = predict_with_forests(
        forests, examples.filter(in_split(VALIDATION))
    )
    best_forest = (
        forests[_get_best_candidate_index(validation_predictions)] if forests else None
    )
    scores = forest_prediction(best_forest, examples).select(
        lit(feature_set).alias("feature_set"),
        *LABEL_COLUMNS,
        col("prediction").alias("probability"),
        *hyperparameter_columns(best_forest),
    )
    return AlarmForestResult(best_forest, scores)


def impurity_importances(spark: SparkSession, forest: Forest | None) -> DataFrame:
    """Rank features by their share of the total impurity reduction in a forest trained on the full feature set."""
    importances = (
        dict(
            zip(
                MODEL_FEATURES,
                forest.impurity_importances(len(MODEL_FEATURES)),
                strict=True,
            )
        )
        if forest
        else {}
    )
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    return create_small_df(
        spark,
        [
            (
                feature,
                "weather" if feature in WEATHER_FEATURES else "calendar",
                importances[feature],
                rank,
            )
            for rank, feature in enumerate(ranked_features, 1)
        ],
        "feature string, feature_group string, importance double, importance_rank int",
    )


def _slice_features(feature_set: str) -> Column:
    return F.slice("features", 1, len(FEATURE_SETS[feature_set]))


def _build_balanced_examples(days: DataFrame, features: Column) -> DataFrame:
    """Return the training examples with balanced class weights, or no rows if either class is missing."""
    train_df = days.filter(in_split(TRAIN))
    total_count, positive_count = train_df.agg(
        count("*"), count_if(col("high_demand") == 1)
    ).first()
    class_size = when(col("high_demand") == 1, positive_count).otherwise(
        total_count - positive_count
    )
    return train_df.filter(lit(0 < positive_count < total_count)).select(
        features.alias("features"),
        col("high_demand").cast("double").alias("label"),
        try_divide(lit(total_count / 2), class_size).alias("weight"),
    )


def _get_best_candidate_index(days: DataFrame) -> int:
    """Return the index of the candidate in the `predictions` array with the highest average precision."""
    labelled_df = days.withColumns(
        {"positive": col("high_demand"), "negative": 1 - col("high_demand")}
    )
    return argmax_first(average_precisions(labelled_df, "predictions"))
