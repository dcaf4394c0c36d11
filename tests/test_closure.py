import numpy as np
import pandas as pd
import pytest

from curbcast.functions.requests import CATEGORY_COLUMNS
from curbcast.plans.closure import duckdb_sql, queries, tree
from curbcast.plans.closure.examples import RequestKinds
from curbcast.plans.ingest.queries import closure_outcome_extract
from curbcast.streaming.queries import stream_closure_risk_scoring
from tests import brute_force
from tests.support import (
    assert_same_rows,
    backdate_latest_file,
    copy_tables,
    read_published_csv,
    make_request,
    run_sql,
    to_pandas,
    write_table,
)


class ReferenceLogisticModel:
    """Reference model that applies the published coefficients using a feature encoding computed in SQL."""

    def __init__(self, data_dir: str, coefficients: pd.DataFrame):
        self.coefficients = coefficients.set_index("feature").coefficient_for_slow
        self.scaling = to_pandas(
            run_sql(duckdb_sql.ENCODED_TOTALS, data_dir)
        ).set_index("feature")
        self.known = (
            to_pandas(run_sql(duckdb_sql.TOP_CATEGORIES, data_dir))
            .groupby("dimension")
            .category
        )

    def design(self, df: pd.DataFrame) -> pd.DataFrame:
        design_matrix = (
            pd.get_dummies(df[list(CATEGORY_COLUMNS)], dtype=float)
            .add_prefix("cat__")
            .assign(intercept=1.0)
        )
        for column in ("month", "day_of_week"):
            scaling = self.scaling.loc[f"num__{column}"]
            design_matrix[f"num__{column}"] = (
                df[column] - scaling.center
            ) / scaling.spread
        return design_matrix.reindex(columns=self.coefficients.index, fill_value=0.0)

    def probability(self, df: pd.DataFrame) -> pd.Series:
        return brute_force.sigmoid(self.design(df) @ self.coefficients)

    def request_probability(self, requests: pd.DataFrame) -> pd.Series:
        features = requests[list(CATEGORY_COLUMNS)].fillna("MISSING")
        requested_dt = requests.requested_date.dt
        for column, fallback in [
            ("service_name", "OTHER_SERVICE"),
            ("agency_responsible", "OTHER_AGENCY"),
        ]:
            features.loc[
                ~features[column].isin(self.known.get_group(column)), column
            ] = fallback
        return self.probability(
            features.assign(
                month=requested_dt.month, day_of_week=(requested_dt.dayofweek + 1) % 7
            )
        )


@pytest.fixture(scope="module")
def examples(data_dir):
    return to_pandas(run_sql(duckdb_sql.WEIGHTED_EXAMPLES, data_dir))


@pytest.fixture(scope="module")
def logistic(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("logistic")
    queries.closure_logistic_coefficients(spark, data_dir, str(output_dir))
    return ReferenceLogisticModel(
        data_dir, read_published_csv(output_dir / "closure_coefficients")
    )


def test_coefficients_minimise_regularised_loss(logistic, examples):
    train = examples.query("split_name == 'train'")
    residuals = train.balanced_weight * (
        logistic.probability(train) - train.target_slow
    )
    gradient = logistic.coefficients + 0.5 * residuals @ logistic.design(train)
    assert set(logistic.coefficients.index) == {"intercept", *logistic.scaling.index}
    assert logistic.coefficients.is_monotonic_decreasing
    assert gradient.abs().max() < 1e-6


def test_request_risk_matches_reference_model(spark, data_dir, logistic, examples):
    risks = to_pandas(queries.closure_request_risk(spark, data_dir)).sort_values(
        "request_id"
    )
    sql = "SELECT DISTINCT * FROM service_requests WHERE year(requested_date) = 2025 ORDER BY request_id"
    requests = to_pandas(run_sql(sql, data_dir))
    validation = examples.query("split_name == 'validation'")
    scores = logistic.probability(validation)
    threshold = brute_force.best_threshold(
        validation.target_slow, scores, validation.sample_weight
    )
    assert risks.request_id.tolist() == requests.request_id.tolist()
    assert np.allclose(
        risks.probability, logistic.request_probability(requests), rtol=0, atol=1e-8
    )
    assert risks.threshold.unique() == pytest.approx([threshold])
    assert risks.flagged.equals(risks.probability >= risks.threshold)


@pytest.mark.parametrize("data_dir", ["town_dir"], indirect=True)
def test_study_evaluates_current_input_weighted_by_request_count(
    spark, data_dir, logistic, examples, used_output_dir
):
    metrics = to_pandas(
        queries.slow_closure_study(spark, data_dir, used_output_dir)
    ).set_index("model_name")
    scored = examples.assign(score=logistic.probability(examples))[
        ["target_slow", "score", "sample_weight"]
    ]
    validation, test = (
        scored[examples.split_name == name].to_numpy().T
        for name in ("validation", "test")
    )
    (labels, scores, weights), threshold = test, brute_force.best_threshold(*validation)
    expected = {
        "test_requests": weights.sum(),
        "threshold": threshold,
        "roc_auc": brute_force.roc_auc(*test),
        "pr_auc": brute_force.average_precision(*test),
        "brier": np.average((scores - labels) ** 2, weights=weights),
        "f1": brute_force.f1(labels, scores, threshold, weights),
    }
    assert metrics.loc["logistic", list(expected)].to_dict() == pytest.approx(expected)
    assert metrics.roc_auc["decision_tree"] > 0.7


def test_calibration_corrects_for_class_balancing(spark, data_dir, logistic, examples):
    bands = (
        to_pandas(queries.closure_risk_calibration(spark, data_dir))
        .set_index("band")
        .sort_index()
    )
    train, test = (examples[examples.split_name == name] for name in ("train", "test"))
    prevalence = np.average(train.target_slow, weights=train.sample_weight)
    scores = logistic.probability(test)
    calibrated = brute_force.sigmoid(
        np.log(scores / (1 - scores)) + np.log(prevalence / (1 - prevalence))
    )
    unweighted = pd.DataFrame(
        {"n": 1, "slow": test.target_slow, "expected": calibrated, "score": scores}
    )
    band_totals = (
        unweighted.mul(test.sample_weight, axis=0)
        .groupby((calibrated * 20).astype(int) + 1)
        .sum()
    )
    assert bands[["n", "slow"]].to_dict() == band_totals[["n", "slow"]].to_dict()
    assert np.allclose(
        bands[["expected_rate", "mean_score"]],
        band_totals[["expected", "score"]].div(band_totals.n, axis=0),
    )
    assert abs(band_totals.expected.sum() - band_totals.slow.sum()) < abs(
        band_totals.score.sum() - band_totals.slow.sum()
    )


def test_stream_scores_each_open_update_once_with_saved_model(
    spark, data_dir, logistic, tmp_path
):
    updates = run_sql("FROM request_updates", data_dir)
    input_dir = copy_tables(data_dir, tmp_path / "feed", "service_requests")
    output_dir = str(tmp_path / "out")
    write_table(tmp_path / "feed", "request_updates", updates[1000:])
    stream_closure_risk_scoring(spark, input_dir, output_dir)
    write_table(tmp_path / "feed", "request_updates", updates[:2000])
    backdate_latest_file(tmp_path / "feed", "request_updates")
    write_table(
        tmp_path / "feed", "service_requests", [make_request(1, "2022-01-01")] * 5000
    )
    scores = to_pandas(
        stream_closure_risk_scoring(spark, input_dir, output_dir)
    ).sort_values("update_id")

    open_updates = (
        to_pandas(updates)
        .drop_duplicates()
        .query("closed_date.isna()")
        .sort_values("update_id")
    )
    assert scores.update_id.tolist() == open_updates.update_id.tolist()
    assert np.allclose(
        scores.probability,
        logistic.request_probability(open_updates),
        rtol=0,
        atol=1e-8,
    )


def test_tree_leaves_meet_min_weight_and_predict_weighted_slow_rate(
    spark, data_dir, examples
):
    scored = to_pandas(queries.closure_tree_scores(spark, data_dir)).eval(
        "quick = n - slow"
    )
    leaf_counts = (
        scored.query("split_name == 'train'")
        .groupby("leaf_id")[["slow", "quick"]]
        .sum()
    )
    weights = leaf_counts / leaf_counts.sum() / 2
    assert scored.n.sum() == examples.sample_weight.sum()
    assert 1 < len(leaf_counts) <= 2 ** scored.max_depth.unique().item()
    assert weights.sum(axis=1).min() >= 0.0004
    assert np.allclose(
        scored.probability,
        (weights.slow / weights.sum(axis=1))[scored.leaf_id],
        rtol=0,
        atol=1e-9,
    )
    test = (
        scored.query("split_name == 'test'")
        .groupby("probability")[["slow", "quick"]]
        .sum()
        .melt(ignore_index=False)
    )
    assert brute_force.roc_auc(test.variable == "slow", test.index, test.value) > 0.6


def test_tree_selects_depth_with_best_validation_average_precision(
    spark, sample_dir, monkeypatch
):
    request_kinds = RequestKinds.of(closure_outcome_extract(spark, sample_dir))
    pr_auc_by_depth = {}
    (selected_depth,) = to_pandas(
        tree.compute_tree_scores(request_kinds)
    ).max_depth.unique()
    for depth in tree.DEPTH_LIMITS:
        monkeypatch.setattr(tree, "DEPTH_LIMITS", (depth,))
        scored = to_pandas(tree.compute_tree_scores(request_kinds)).query(
            "split_name == 'validation'"
        )
        counts = (
            scored.groupby("score")[["positive", "negative"]]
            .sum()
            .melt(ignore_index=False)
            .query("value > 0")
        )
        pr_auc_by_depth[depth] = brute_force.average_precision(
            counts.variable == "positive", counts.index, counts.value
        )
    assert len(set(pr_auc_by_depth.values())) == 3
    assert selected_depth == max(pr_auc_by_depth, key=pr_auc_by_depth.get)


@pytest.mark.parametrize("data_dir", ["town_dir"], indirect=True)
def test_ablation_ranks_service_name_as_most_important_feature(
    spark, data_dir, logistic, examples
):
    ablations = to_pandas(
        queries.closure_field_contributions(spark, data_dir)
    ).set_index("left_out")
    train, test = (examples[examples.split_name == name] for name in ("train", "test"))
    losses = -np.log(np.abs(1 - train.target_slow - logistic.probability(train)))
    objective = (
        logistic.coefficients**2
    ).sum() / 2 + 0.5 * train.balanced_weight @ losses
    pr_auc = brute_force.average_precision(
        test.target_slow, logistic.probability(test), test.sample_weight
    )
    assert ablations.loc[
        "none", ["train_objective", "pr_auc"]
    ].tolist() == pytest.approx([objective, pr_auc])
    assert (len(logistic.scaling) - ablations.features).to_dict() == {
        "none": 0,
        **dict.fromkeys(["month", "day_of_week"], 1),
        **train[list(CATEGORY_COLUMNS)].nunique(),
    }
    assert (ablations.train_objective.idxmin(), ablations.pr_auc_drop.idxmax()) == (
        "none",
        "service_name",
    )


def test_models_handle_high_cardinality_location_type(spark, tmp_path):
    rare_rows = [
        make_request(
            i, "2022-05-02", "2022-05-03" if i % 4 else None, location_type=f"L{i}"
        )
        for i in range(5000)
    ]
    common_rows = [make_request(9000, "2022-05-02", location_type="Slow lane")] * 2000
    data_dir = write_table(tmp_path, "service_requests", rare_rows + common_rows)
    assert queries.closure_feature_encoding(spark, data_dir).count() == 5001 + 3 + 2

    coefficients = (
        to_pandas(queries.closure_logistic_coefficients(spark, data_dir))
        .set_index("feature")
        .iloc[:, 0]
    )
    location_coefs = coefficients[[f"cat__location_type_L{i}" for i in range(5000)]]
    base_logit = coefficients[~coefficients.index.str.contains("location_type")].sum()
    is_slow = np.arange(5000) % 4 == 0
    weights = 7000 / 2 / np.where(is_slow, 3250, 3750)
    assert np.allclose(
        location_coefs
        + 0.5 * weights * (brute_force.sigmoid(base_logit + location_coefs) - is_slow),
        0,
        atol=1e-6,
    )

    leaf_sizes = (
        to_pandas(queries.closure_tree_scores(spark, data_dir))
        .groupby("probability")
        .n.sum()
    )
    assert leaf_sizes.tolist() == [5000, 2000]


@pytest.fixture
def awkward_requests(tmp_path):
    """Requests with ties at the vocabulary cutoff, names that collide with fallback categories, and unseen categories."""
    service_names = [
        None,
        "MISSING",
        "",
        "OTHER_SERVICE",
        "it's",
        "\U0001f6b2",
        "～",
        *(f"S{i}" for i in range(175)),
    ]
    rows = [
        make_request(
            i, "2022-05-02", "2022-05-03" if i % 3 else None, service_name=name
        )
        for i, name in enumerate(service_names)
    ]
    rows += [
        make_request(
            900, "2025-07-08", service_name="New", source="Drone", location_type=None
        )
    ] * 700
    return write_table(tmp_path, "service_requests", rows)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.closure_weighted_examples, duckdb_sql.WEIGHTED_EXAMPLES),
        (queries.closure_feature_encoding, duckdb_sql.ENCODED_TOTALS),
        (queries.category_drift_by_year, duckdb_sql.CATEGORY_DRIFT),
        (queries.slow_rate_tables, duckdb_sql.SLOW_RATES),
    ],
    ids=["examples", "encoding", "drift", "rates"],
)
def test_category_edge_cases_match_sql(spark, awkward_requests, job, sql):
    assert_same_rows(job(spark, awkward_requests), run_sql(sql, awkward_requests))


@pytest.mark.parametrize(
    "first_request", ["2022-01-01", "2024-01-01"], ids=["one_class", "no_training_year"]
)
def test_model_outputs_are_empty_without_both_classes_in_training(
    spark, tmp_path, first_request
):
    rows = [
        make_request(1, first_request, first_request),
        make_request(2, "2025-01-01"),
    ]
    data_dir = write_table(tmp_path, "service_requests", rows)
    examples_df = queries.closure_weighted_examples(spark, data_dir)
    assert_same_rows(examples_df, run_sql(duckdb_sql.WEIGHTED_EXAMPLES, data_dir))
    assert_same_rows(
        queries.closure_feature_encoding(spark, data_dir),
        run_sql(duckdb_sql.ENCODED_TOTALS, data_dir),
    )
    assert queries.closure_request_risk(spark, data_dir).isEmpty()
    assert queries.closure_risk_calibration(spark, data_dir).isEmpty()
    assert queries.slow_closure_study(spark, data_dir).isEmpty()
    assert queries.closure_field_contributions(spark, data_dir).isEmpty()
