"""Test metric and ranking operators against brute-force references, with groups that span several partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, least, lit, when

from curbcast.operators import running
from curbcast.operators.agreement import adjusted_rand_index, compute_pair_agreement
from curbcast.operators.binned_ranking import (
    PR_AUC_TOLERANCE,
    ROC_AUC_TOLERANCE,
    estimate_ranking_metrics,
)
from curbcast.operators.classification import (
    metrics_at_threshold,
    ranking_metrics,
    build_score_curve,
    with_tally_columns,
)
from curbcast.operators.correlation import compute_spearman
from curbcast.operators.lookup import lookup_join
from curbcast.operators.regression import error_metrics
from curbcast.operators.running import Levels, exact_quantiles, with_running_totals
from curbcast.operators.thresholds import evaluate_on_holdout, sweep_thresholds
from curbcast.plans.monitoring import duckdb_sql, queries
from curbcast.plans.report.scoreboard import select_best_models, read_metrics_document
from curbcast.session import create_small_df
from curbcast.sources.published import MissingTableError
from tests import brute_force
from tests.support import assert_same_rows, at, run_sql, to_pandas, write_table

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def scored():
    rng = np.random.default_rng(1)
    model_specs = {
        "smooth": (1500, lambda x: x),
        "tied": (400, lambda x: x.round(1)),
        "crowded": (400, lambda x: 0.5001 + x * 1e-9),
        "neighbouring_doubles": (
            50,
            lambda x: np.where(x > 0.5, np.nextafter(0.3, 1), 0.3),
        ),
        "constant": (30, lambda x: 0 * x + 0.2),
    }
    frames = []
    for model, (size, score_fn) in model_specs.items():
        risk = rng.random(size)
        columns = {
            "y": (rng.random(size) < risk).astype(int),
            "w": rng.integers(1, 50, size),
        }
        split = rng.choice(["validation", "test"], size)
        frames.append(
            pd.DataFrame(
                {"model": model, "split_name": split, "p": score_fn(risk), **columns}
            )
        )
    return pd.concat(frames, ignore_index=True)


@pytest.fixture(
    params=[running.MAX_UNCUT_ROWS, 0], ids=["one_window", "cut_into_ranges"]
)
def either_layout(request, monkeypatch):
    """Run a test with both running-total strategies: single window (small input) and range-partitioned (large)."""
    monkeypatch.setattr(running, "MAX_UNCUT_ROWS", request.param)


@pytest.fixture
def tallies(spark, scored, either_layout):
    return with_tally_columns(spark.createDataFrame(scored), "y", "p", "w")


def test_running_totals_span_partitions_and_keep_null_groups(spark, either_layout):
    df = spark.range(1000).select("id", when(col("id") % 10 > 0, "hot").alias("group"))
    result = to_pandas(
        with_running_totals(df, ["group"], "id", ["id"], descending=True)
    ).sort_values("id")[::-1]
    groups = result.groupby("group", dropna=False)["id"]
    assert len(result) == 1000
    assert result["running_id"].equals(groups.cumsum())
    assert result["total_id"].equals(groups.transform("sum"))


def test_exact_quantiles(spark, either_layout):
    groups = {
        "single": [4.0],
        "pair": [1.0, 2.0],
        "tied": [1.0] * 7 + [3.0] * 3,
        "many": np.arange(101.0) ** 2,
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    levels = Levels(first=0, stride=1, scale=7, steps=8)
    actual = to_pandas(
        exact_quantiles(
            create_small_df(spark, rows, "name string, x double"), ["name"], "x", levels
        )
    )
    for name, values in groups.items():
        quantiles = actual[actual["name"] == name].sort_values("step")["quantile"]
        assert quantiles.tolist() == pytest.approx(np.quantile(values, levels.values()))


def test_ranking_metrics_exact_and_estimated(tallies, scored):
    exact = to_pandas(ranking_metrics(tallies, ["model"])).set_index("model")
    estimated = to_pandas(estimate_ranking_metrics(tallies, ["model"])).set_index(
        "model"
    )
    for model, rows in scored.groupby("model"):
        assert exact.roc_auc[model] == pytest.approx(
            brute_force.roc_auc(rows.y, rows.p, rows.w)
        )
        assert exact.pr_auc[model] == pytest.approx(
            brute_force.average_precision(rows.y, rows.p, rows.w)
        )
        assert estimated.roc_auc[model] == pytest.approx(
            exact.roc_auc[model], abs=ROC_AUC_TOLERANCE
        )
        assert estimated.pr_auc[model] == pytest.approx(
            exact.pr_auc[model], abs=PR_AUC_TOLERANCE
        )


def test_threshold_sweep(tallies, scored):
    sweep = to_pandas(
        sweep_thresholds(build_score_curve(tallies, ["model"]), ["model"])
    )
    for model, rows in scored.groupby("model"):
        actual = sweep[sweep.model == model].sort_values("step")
        assert actual.threshold.tolist() == brute_force.candidate_thresholds(rows.p)
        assert actual.f1.tolist() == pytest.approx(
            [brute_force.f1(rows.y, rows.p, t, rows.w) for t in actual.threshold]
        )
        assert actual.threshold[actual.best_f1].item() == brute_force.best_threshold(
            rows.y, rows.p, rows.w
        )


def test_holdout_tunes_threshold_on_validation_and_evaluates_on_test(tallies, scored):
    results = evaluate_on_holdout(
        tallies.where("model != 'tied' OR split_name = 'test'"), ["model"]
    ).collect()
    assert {result.model for result in results} == set(scored.model) - {"tied"}
    splits = scored.groupby(["model", "split_name"])
    for result in results:
        validation, test = (
            splits.get_group((result.model, name)) for name in ("validation", "test")
        )
        assert result.threshold == brute_force.best_threshold(
            validation.y, validation.p, validation.w
        )
        assert result.f1 == pytest.approx(
            brute_force.f1(test.y, test.p, result.threshold, test.w)
        )
        assert result.brier == pytest.approx(
            np.average((test.p - test.y) ** 2, weights=test.w)
        )


def test_metrics_when_a_class_is_absent(spark):
    rows = [("no", 0, 0.1), ("no", 0, 0.2), ("yes", 1, 0.5), ("yes", 1, 0.1)]
    tallies = with_tally_columns(
        create_small_df(spark, rows, "model string, y int, p double"), "y", "p"
    )
    ranking = ranking_metrics(tallies, ["model"]).select("model", "roc_auc", "pr_auc")
    assert sorted(ranking.collect()) == [("no", None, 0.0), ("yes", None, 1.0)]
    assert_same_rows(
        estimate_ranking_metrics(tallies, ["model"]).select(ranking.columns),
        ranking,
        PR_AUC_TOLERANCE,
    )
    rates = metrics_at_threshold(tallies, ["model"], 0.5).select(
        "model", "precision", "recall", "balanced_accuracy"
    )
    assert sorted(rates.collect()) == [("no", 0.0, 0.0, 1.0), ("yes", 1.0, 0.5, 0.5)]


def test_invalid_score_log_entries_are_excluded(spark, tmp_path):
    nan, infinity = float("nan"), float("inf")
    entries = [
        (1, 1.0, None),
        (0, 0.0, 2.5),
        *((y, 0.5, 1.0) for y in (None, -1, 2)),
        *((1, score, 1.0) for score in (None, nan, -0.1, 1.1)),
        *((1, 0.5, weight) for weight in (0.0, -1.0, nan, infinity)),
    ]
    common_fields = {
        "question": "q",
        "model_name": "m",
        "split_name": "test",
        "scored_at": at("2025-01-01"),
    }
    rows = [
        {**common_fields, "score_id": n, "y": y, "score": s, "weight": w}
        for n, (y, s, w) in enumerate(entries)
    ]
    metrics = queries.classification_metrics(
        spark, write_table(tmp_path, "risk_scores", rows)
    )
    assert metrics.select("tp", "fp", "fn", "tn", "brier").collect() == [
        (1.0, 0.0, 0.0, 2.5, 0.0)
    ]


def test_confidence_intervals_and_drift_for_degenerate_classifiers(spark, tmp_path):
    entries = [
        *(("flawless", "validation", "2024-01-05", y, float(y), 2.0) for y in (0, 1)),
        *(("flawless", "test", "2025-01-05", y, 0.5, 3.0) for y in (0, 1)),
        *(("one_positive", "test", "2025-01-05", y, 0.2, 4.0 - 3 * y) for y in (0, 1)),
        ("one_class", "validation", "2024-02-01", 0, 0.3, None),
    ]
    columns = ("model_name", "split_name", "scored_at", "y", "score", "weight")
    rows = [
        {
            **dict(zip(columns, entry, strict=True)),
            "question": "q",
            "scored_at": at(entry[2]),
        }
        for entry in entries
    ]
    data_dir = write_table(tmp_path, "risk_scores", rows)

    intervals = queries.roc_auc_confidence(spark, data_dir)
    assert sorted(intervals.drop("question").collect()) == [
        ("flawless", "test", 0.5, 0.0, 0.5, 0.5),
        ("flawless", "validation", 1.0, 0.0, 1.0, 1.0),
        ("one_class", "validation", None, None, None, None),
        ("one_positive", "test", 0.5, None, None, None),
    ]
    drift = queries.score_distribution_drift(spark, data_dir)
    assert [row.drifted for row in sorted(drift.collect())] == [
        False,
        True,
        False,
        None,
    ]
    assert_same_rows(drift, run_sql(duckdb_sql.SCORE_DRIFT, data_dir))


def test_forecast_errors_in_degenerate_groups(spark):
    rows = [
        ("one", 3.0, 1.0),
        *[("flawless", 0.1, 0.1)] * 3,
        ("floored", 0.0, -5.0),
        ("floored", 0.0, 0.0),
    ]
    forecasts = create_small_df(spark, rows, "model string, y double, p double")
    errors = {
        row.model: row
        for row in forecasts.groupBy("model").agg(*error_metrics("y", "p")).collect()
    }
    assert [errors[name].r2 for name in ("one", "flawless", "floored")] == [
        None,
        1.0,
        0.0,
    ]
    assert errors["one"].poisson_deviance == pytest.approx(2 * (3 * np.log(3) - 2))
    assert (errors["floored"].mae, errors["floored"].poisson_deviance) == (1e-8, 2e-8)


def test_spearman(spark, either_layout, scored):
    actual = to_pandas(
        compute_spearman(spark.createDataFrame(scored), ["model"], coarse="y", fine="p")
    ).set_index("model")
    for model, rows in scored.groupby("model"):
        assert actual.row_count[model] == len(rows)
        assert actual.spearman_rho[model] == pytest.approx(
            rows[["y", "p"]].rank().corr().iloc[0, 1], nan_ok=True
        )


@pytest.mark.parametrize(
    "labels",
    [
        [(1, 5), (1, 5), (2, 7)],
        [(1, 1), (1, 2), (2, 1), (2, 2), (2, 2), (3, 1)],
        [(1, 1), (1, 2), (1, 3)],
    ],
)
def test_adjusted_rand_index(spark, labels):
    df = create_small_df(spark, [*labels, (None, 1), (1, None)], "a int, b int")
    expected = brute_force.adjusted_rand_index(*zip(*labels, strict=True))
    assert adjusted_rand_index(df, "a", "b") == pytest.approx(expected)


def test_pair_agreement_on_empty_and_large_inputs(spark):
    labels = spark.range(3_000_000).select(
        (col("id") % 2).alias("a"), (col("id") % 4).alias("b")
    )
    assert compute_pair_agreement(labels.limit(0), "a", "b").collect() == [
        (0, 0, 0, 0, 0, 1.0)
    ]
    assert adjusted_rand_index(labels, "a", "b") == pytest.approx(0.5, abs=1e-5)


def test_large_lookup_uses_salted_join_instead_of_broadcast(spark, capsys):
    df = spark.range(500).withColumn("key", when(col("id") > 5, least("id", lit(20))))
    lookup = spark.range(10, 30).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    salted = lookup_join(df, lookup, ["key"], "left", broadcast_bytes=10)
    salted.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_same_rows(salted, df.join(lookup, "key", "left"))


def test_model_selection_handles_ties_single_candidates_and_baselines(spark):
    rows = [
        ("count", "seasonal_baseline", 1.0, None),
        ("count", "random_forest", 2.0, None),
        ("slow_closure", "decision_tree", None, 0.3),
        ("slow_closure", "logistic", None, 0.3),
    ]
    best_models = select_best_models(
        create_small_df(
            spark, rows, "question string, model_name string, mae double, pr_auc double"
        )
    )
    assert sorted(
        best_models.select(
            "contest", "model_name", "best_value", "other_value"
        ).collect()
    ) == [
        ("count", "random_forest", 2.0, None),
        ("slow_closure", "logistic", 0.3, 0.3),
    ]


def test_reading_unpublished_metrics_raises(spark, tmp_path):
    with pytest.raises(MissingTableError):
        read_metrics_document(spark, str(tmp_path))


def test_approx_monthly_ranking_metrics_are_within_tolerance(spark, data_dir):
    estimates = queries.approx_ranking_metrics(spark, data_dir).toArrow()
    exact = run_sql(duckdb_sql.EXACT_MONTHLY_RANKING_METRICS, data_dir)
    assert_same_rows(
        estimates.drop(["roc_auc", "pr_auc"]), exact.drop(["roc_auc", "pr_auc"])
    )
    estimates, exact = (
        to_pandas(table).set_index(table.column_names[:3]).sort_index()
        for table in (estimates, exact)
    )
    assert estimates.roc_auc.isna().equals(exact.roc_auc.isna())
    assert (estimates - exact).roc_auc.abs().max() <= ROC_AUC_TOLERANCE
    assert (estimates - exact).pr_auc.abs().max() <= PR_AUC_TOLERANCE


def test_approx_threshold_grid_rank_error_is_within_tolerance(spark, data_dir):
    scores = to_pandas(run_sql(duckdb_sql.VALID_SCORES, data_dir)).query(
        "split_name == 'validation'"
    )
    grids = to_pandas(queries.approx_threshold_grid(spark, data_dir)).groupby(
        ["question", "model_name"]
    )
    for model, rows in scores.groupby(["question", "model_name"]):
        grid = grids.get_group(model).sort_values("step")
        sorted_scores = np.sort(rows.score)
        tolerance = 0.001 + 1 / len(rows)
        assert grid.row_count.tolist() == [len(rows)] * 160
        assert grid.threshold.is_monotonic_increasing
        assert (
            sorted_scores.searchsorted(grid.threshold, "left") / len(rows)
            <= grid.quantile_level + tolerance
        ).all()
        assert (
            sorted_scores.searchsorted(grid.threshold, "right") / len(rows)
            >= grid.quantile_level - tolerance
        ).all()
