"""Three models of the daily snow request count, fitted on the training split and tuned on the validation split."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, avg, coalesce, col, exp, get, lit, month, when

from curbcast.functions.dates import TEST, TRAIN, VALIDATION, in_split
from curbcast.operators.forest import (
    Forest,
    ForestParamGrid,
    forest_prediction,
    predict_with_forests,
    grow_forests,
    hyperparameter_columns,
)
from curbcast.operators.glm import POISSON, fit_linear_models
from curbcast.operators.importance import permutation_importance
from curbcast.operators.tuning import argmin_first, mean_absolute_errors
from curbcast.plans.snow.daily import MODEL_FEATURES
from curbcast.session import in_parallel, create_small_df
from curbcast.settings import SEED

# Hyperparameter search grids.
POISSON_ALPHAS = (0.001, 0.01, 0.1, 1.0)
DEMAND_FOREST_GRID = ForestParamGrid(
    trees=350, depth_limits=(5, 9, None), leaf_sizes=(3, 10, 25), sample_features=False
)

PERMUTATION_REPEATS = 40

DAY_COLUMNS = ("weather_date", "split_name", "request_count")


def seasonal_baseline(days_df: DataFrame) -> DataFrame:
    """Predict each test day's count as its month's training mean, falling back to the overall training mean."""
    train_mean = avg(when(in_split(TRAIN), col("request_count")))
    monthly_mean = train_mean.over(Window.partitionBy(month("weather_date")))
    prediction = coalesce(monthly_mean, train_mean.over(Window.partitionBy()))
    forecast_df = days_df.select(
        *DAY_COLUMNS,
        prediction.alias("prediction"),
        monthly_mean.isNull().alias("used_fallback")
    )
    return forecast_df.filter(in_split(TEST))


@dataclass(frozen=True)
class PoissonSearchResult:
    """The MAE per alpha, plus the best model's effects and forecast for all days. All are empty if no model was fitted."""

    candidates: DataFrame
    effects: DataFrame
    forecast: DataFrame


def tune_poisson(days_df: DataFrame) -> PoissonSearchResult:
    """Fit a regularised Poisson regression for each alpha and select the one with the lowest validation MAE."""
    spark = days_df.sparkSession
    train_df = days_df.filter(in_split(TRAIN))
    # Scale alpha by the row count: it is defined relative to the mean loss, but the solver sums the losses.
    train_count = train_df.count()
    penalties = [alpha * train_count for alpha in POISSON_ALPHAS]
    models = fit_linear_models(
        _build_training_examples(train_df), len(MODEL_FEATURES), POISSON, penalties
    )
    predictions = array(*(exp(model.predictor("features")) for model in models)).cast(
        "array<double>"
    )
    scored_df = days_df.select(*DAY_COLUMNS, predictions.alias("predictions"))

    def compute_split_maes(split: str) -> list[float]:
        return mean_absolute_errors(
            scored_df.filter(in_split(split)), "request_count", "predictions"
        )

    train_maes, validation_maes = in_parallel(
        spark, (partial(compute_split_maes, split) for split in (TRAIN, VALIDATION))
    )
    best_index = argmin_first(validation_maes)
    candidates = [
        (
            POISSON_ALPHAS[index],
            models[index].intercept,
            train_maes[index],
            validation_mae,
            index == best_index,
        )
        for index, validation_mae in enumerate(validation_maes)
    ]
    alpha = POISSON_ALPHAS[best_index]
    coefficients = (
        dict(zip(MODEL_FEATURES, models[best_index].coefficients, strict=True))
        if candidates
        else {}
    )
    forecast_df = scored_df.select(
        *DAY_COLUMNS,
        get("predictions", best_index).alias("prediction"),
        lit(alpha).alias("alpha")
    )
    return PoissonSearchResult(
        create_small_df(
            spark,
            candidates,
            "alpha double, intercept double, train_mae double, validation_mae double, chosen boolean",
        ),
        create_small_df(
            spark,
            [
                (feature, alpha, value, math.exp(value))
                for feature, value in coefficients.items()
            ],
            "feature string, alpha double, coefficient_per_sd double, multiplicative_effect_per_sd double",
        ),
        forecast_df.filter(lit(bool(candidates))),
    )


@dataclass(frozen=True)
class ForestSearchResult:
    """The best forest and its forecast for all days. Without training data, these are None and empty respectively."""

    forest: Forest | None
    forecast: DataFrame


def tune_demand_forest(
    days_df: DataFrame, grid: ForestParamGrid = DEMAND_FOREST_GRID, seed: int = SEED
) -> ForestSearchResult:
    """Grid-search random forests and select the one with the lowest validation MAE."""
    forests = grow_forests(
        _build_training_examples(days_df.filter(in_split(TRAIN))), grid, seed
    )
    features_df = days_df.select(*DAY_COLUMNS, "features")
    scored_df = predict_with_forests(forests, features_df.filter(in_split(VALIDATION)))
    best_forest = (
        forests[
            argmin_first(
                mean_absolute_errors(scored_df, "request_count", "predictions")
            )
        ]
        if forests
        else None
    )
    return ForestSearchResult(
        best_forest,
        forest_prediction(best_forest, features_df).select(
            "*", *hyperparameter_columns(best_forest)
        ),
    )


def compute_permutation_importances(
    days_df: DataFrame, forest: Forest | None, seed: int = SEED
) -> DataFrame:
    """Compute the increase in the forest's test MAE when each feature is permuted within the test split."""
    importances_df = permutation_importance(
        days_df.filter(in_split(TEST)).withColumnRenamed("request_count", "label"),
        "weather_date",
        partial(forest_prediction, forest),
        PERMUTATION_REPEATS,
        seed,
    )
    feature_name = lit(list(MODEL_FEATURES))[col("position")]
    return importances_df.select(
        feature_name.alias("feature"),
        lit(PERMUTATION_REPEATS).alias("repeats"),
        "base_mae",
        "importance_mae",
    )


def _build_training_examples(train_df: DataFrame) -> DataFrame:
    return train_df.select(
        "features",
        col("request_count").cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
