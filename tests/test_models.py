"""Test the model operators on synthetic data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import array, col, lit, rand

from curbcast.operators import passes
from curbcast.operators.forest import (
    Forest,
    ForestParamGrid,
    predict_with_forests,
    grow_forests,
)
from curbcast.operators.glm import (
    LOGISTIC,
    POISSON,
    fit_linear_models,
    evaluate_poisson_per_series,
)
from curbcast.operators.importance import permutation_importance
from curbcast.operators.scaling import fit_scaler
from curbcast.operators.tree import MIN_GAIN, score_by_depth
from curbcast.operators.tuning import argmax_first, argmin_first
from curbcast.session import create_small_df
from tests import brute_force
from tests.support import to_pandas


@pytest.fixture(scope="module")
def features():
    """Return a matrix with two informative features, a noise feature, a constant and the sum of the first two."""
    samples = np.random.default_rng(2).normal(size=(400, 3))
    return np.column_stack([samples, np.zeros(400), samples[:, 0] + samples[:, 1]])


def examples(spark, features, label, weight=1.0):
    return spark.createDataFrame(
        pd.DataFrame(
            {"features": list(features), "label": label * 1.0, "weight": weight}
        )
    )


def with_feature_vectors(df):
    return df.withColumn("features", array_to_vector("features"))


@pytest.mark.parametrize("collected_subtotals", [16, 2])
def test_poisson_fit_converges_across_multiple_tasks(
    spark, features, monkeypatch, collected_subtotals
):
    monkeypatch.setattr(passes, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(passes, "MAX_COLLECTED_SUBTOTALS", collected_subtotals)
    counts = np.random.default_rng(3).poisson(
        np.exp(1 + 2.5 * features[:, 0] - features[:, 1])
    )
    penalties = [0.1, 400.0]
    models = fit_linear_models(examples(spark, features, counts), 5, POISSON, penalties)
    for penalty, model in zip(penalties, models, strict=True):
        intercept, coefficients = brute_force.ridge_fit(
            features, counts, np.ones(400), penalty, poisson=True
        )
        assert [model.intercept, *model.coefficients] == pytest.approx(
            [intercept, *coefficients], abs=1e-7
        )
        assert model.coefficients[3] == 0


@pytest.mark.parametrize("scale", [1.0, 1e8])
def test_logistic_fit_with_penalised_intercept_converges_on_separable_classes(
    spark, features, scale
):
    label = features[:, 0] > 1
    weight = scale * np.random.default_rng(4).integers(1, 9, 400)
    train_df = examples(spark, features, label, weight)
    (model,) = fit_linear_models(train_df, 5, LOGISTIC, [2.0], penalise_intercept=True)
    solution = np.r_[model.intercept, model.coefficients]
    design = np.column_stack([np.ones(400), features])
    probability = (1 + np.tanh(design @ solution / 2)) / 2
    assert (weight * (probability - label)) @ design + 2 * solution == pytest.approx(
        0, abs=1e-3
    )


def test_sparse_and_dense_examples_give_the_same_model(spark, features):
    positions = np.random.default_rng(7).permuted(
        np.tile(np.arange(9), (400, 1)), axis=1
    )[:, :2]
    dense = np.zeros((400, 9))
    np.put_along_axis(dense, positions, features[:, :2], axis=1)
    soft_labels = brute_force.sigmoid(features[:, 0] + features[:, 2])
    columns = {
        "positions": list(positions),
        "features": list(features[:, :2]),
        "label": soft_labels,
        "weight": 1.0,
    }
    (actual,), (expected,) = (
        fit_linear_models(df, 9, LOGISTIC, [1.0])
        for df in (
            spark.createDataFrame(pd.DataFrame(columns)),
            examples(spark, dense, soft_labels),
        )
    )
    assert [actual.intercept, *actual.coefficients] == pytest.approx(
        [expected.intercept, *expected.coefficients]
    )


def test_fit_returns_no_models_for_degenerate_labels_or_empty_input(spark, features):
    zero_label_df = examples(spark, features, np.zeros(400))
    assert fit_linear_models(zero_label_df, 5, POISSON, [1.0]) == []
    assert (
        fit_linear_models(zero_label_df.withColumn("label", lit(1)), 5, LOGISTIC, [1.0])
        == []
    )
    assert fit_linear_models(zero_label_df.limit(0), 5, LOGISTIC, [1.0]) == []


def test_series_without_training_counts_or_validation_days_are_skipped(spark):
    series = {
        "no_test_days": [("train", 2), ("train", 4), ("validation", 5)],
        "no_counts": [("train", 0), ("validation", 5)],
        "no_validation_days": [("train", 2), ("test", 5)],
    }
    rows = [
        (name, split, [7.0], label)
        for name, days in series.items()
        for split, label in days
    ]
    daily_df = create_small_df(
        spark,
        rows,
        "name string, split_name string, features array<double>, label bigint",
    )
    (errors,) = evaluate_poisson_per_series(daily_df, ["name"], [0.1]).collect()
    assert errors == ("no_test_days", 0.1, 2, pytest.approx(2), None)


def test_truncated_tree_matches_tree_trained_with_same_max_depth(spark, features):
    df = with_feature_vectors(
        examples(spark, features, 5 * (features[:, 0] > 0) + features[:, 1] ** 2)
    ).coalesce(1)
    max_depths = (1, 3, 8)
    truncated = to_pandas(
        score_by_depth(df, df, max_depths, min_leaf_share=0.01).drop("features")
    ).sort_values("label")
    for index, max_depth in enumerate(max_depths):
        estimator = DecisionTreeRegressor(
            maxDepth=max_depth,
            minWeightFractionPerNode=0.01,
            minInfoGain=MIN_GAIN,
            weightCol="weight",
            leafCol="leaf",
        )
        expected = to_pandas(
            estimator.fit(df).transform(df).drop("features")
        ).sort_values("label")
        assert truncated.scores.str[index].tolist() == pytest.approx(
            expected.prediction.tolist()
        )
        assert (
            brute_force.adjusted_rand_index(truncated.leaves.str[index], expected.leaf)
            == 1
        )


def predicted(forest, df):
    return to_pandas(forest.predict(df)).sort_values("label").prediction.tolist()


def test_truncated_forest_matches_mllib_forest_with_same_max_depth(
    spark, features, tmp_path
):
    train_df = examples(spark, features, 5 * (features[:, 0] > 0) + features[:, 1] ** 2)
    grid = ForestParamGrid(
        trees=8, depth_limits=(3, None), leaf_sizes=(5,), sample_features=False
    )
    truncated, full_depth = grow_forests(train_df, grid)
    (mllib_model,) = grow_forests(
        train_df.orderBy(rand(1)), grid._replace(depth_limits=(3,))
    )[0].trees.models
    expected = to_pandas(
        mllib_model.transform(with_feature_vectors(train_df)).select(
            "label", "prediction"
        )
    ).sort_values("label")
    assert (
        predicted(truncated, train_df)
        == pytest.approx(expected.prediction.tolist())
        != predicted(full_depth, train_df)
    )
    assert truncated.impurity_importances(5) == pytest.approx(
        mllib_model.featureImportances.toArray()
    )
    truncated.save(str(tmp_path))
    assert predicted(
        Forest.load(spark, str(tmp_path), truncated.setting), train_df
    ) == predicted(truncated, train_df)


def test_forest_trained_in_batches_averages_all_trees(spark, features, monkeypatch):
    monkeypatch.setattr("curbcast.operators.forest.EFFORT_PER_FIT", 3)
    train_df = examples(spark, features, features[:, 0] * features[:, 1])
    (forest,) = grow_forests(
        train_df,
        ForestParamGrid(
            7, depth_limits=(None,), leaf_sizes=(5,), sample_features=False
        ),
    )
    vector_df = with_feature_vectors(train_df).orderBy("label")
    models = forest.trees.models
    batch_predictions = [
        to_pandas(model.transform(vector_df).select("prediction")).prediction
        for model in models
    ]
    assert [model.getNumTrees for model in models] == [3, 2, 2]
    assert predicted(forest, train_df) == pytest.approx(
        np.average(batch_predictions, axis=0, weights=[3, 2, 2])
    )


def test_forests_predict_held_out_classes(spark, features):
    label = features[:, 0] > 0.8
    grid = ForestParamGrid(
        trees=20, depth_limits=(1, None), leaf_sizes=(3,), sample_features=True
    )
    forests = grow_forests(
        examples(spark, features[:300], label[:300], 1 + 3.0 * label[:300]), grid
    )
    holdout_df = examples(spark, features[300:], label[300:]).withColumn(
        "key", col("features")[2]
    )
    scored = to_pandas(
        predict_with_forests(forests, holdout_df).withColumn("p", col("predictions")[1])
    )
    assert len(scored) == 100
    assert scored.p.between(0, 1).all()
    assert brute_force.roc_auc(scored.label, scored.p) > 0.97
    importances = forests[1].impurity_importances(5)
    assert (np.argmax(importances), importances[3], sum(importances)) == (
        0,
        0,
        pytest.approx(1),
    )


def test_permutation_importance(spark, features):
    daily_df = examples(spark, features, features[:, 0]).withColumn(
        "day", col("features")[2]
    )

    def make_predictor(offset):
        return lambda df: df.withColumn("prediction", col("features")[0] + offset)

    unbiased = to_pandas(
        permutation_importance(daily_df, "day", make_predictor(0), repeats=40)
    )
    unbiased = unbiased.set_index("position").sort_index()
    mean_abs_diff = np.abs(features[:, 0][:, None] - features[:, 0]).mean()
    assert unbiased.importance_mae.tolist() == pytest.approx(
        [mean_abs_diff, 0, 0, 0, 0], rel=0.02
    )
    # The large offset makes the error linear in the feature, so MAE is unchanged only if each value is used exactly once.
    biased = to_pandas(
        permutation_importance(daily_df, "day", make_predictor(100), repeats=3)
    )
    assert biased.base_mae.tolist() == pytest.approx([100] * 5)
    assert biased.importance_mae.tolist() == pytest.approx([0] * 5, abs=1e-9)


def test_constant_feature_scales_to_exactly_zero(spark):
    df = spark.range(0, 1000, 1, 7).select(array(lit(0.1), col("id") / 3).alias("x"))
    scaled = np.stack(
        to_pandas(df.select(fit_scaler(df, "x").standardise("x").alias("z"))).z
    )
    assert not scaled[:, 0].any()
    assert (scaled[:, 1].mean(), scaled[:, 1].var()) == pytest.approx((0, 1), abs=1e-12)


def test_argmin_and_argmax_return_first_index_on_ties():
    assert (
        argmin_first([0.4, 0.1 + 0.2, 0.3]),
        argmax_first([0.1, 0.3, 0.1 + 0.2]),
        argmin_first([]),
    ) == (1, 1, 0)
