"""Slow-closure jobs over the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from curbcast.functions.requests import CATEGORY_COLUMNS, requested_in_years
from curbcast.plans.closure.calibration import build_calibration_table
from curbcast.plans.closure.categories import (
    compute_category_drift,
    fit_vocabulary,
    get_top_categories,
)
from curbcast.plans.closure.contributions import compute_field_contributions
from curbcast.plans.closure.encoding import PREDICTORS, compute_encoded_totals
from curbcast.plans.closure.examples import (
    RequestKinds,
    summarize_splits,
    build_weighted_examples,
)
from curbcast.plans.closure.logistic import RiskModel, publish_coefficients
from curbcast.plans.closure.rates import publish_slow_rates
from curbcast.plans.closure.study import run_closure_study
from curbcast.plans.closure.tree import compute_tree_scores
from curbcast.plans.ingest.extracts import (
    CLOSURE,
    aggregate_closure_groups,
    build_closure_outcomes,
)
from curbcast.plans.ingest.run import publish_extracts
from curbcast.session import materialize, new_scratch_path, create_small_df
from curbcast.settings import TEST_WINDOW
from curbcast.sources.tables import read_table


def _load_closure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_closure_groups(read_table(spark, data_dir, "service_requests"))


def _load_request_kinds(spark: SparkSession, data_dir: str) -> RequestKinds:
    return RequestKinds.of(_load_closure_groups(spark, data_dir))


def _load_yearly_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate closure outcomes without the month and weekday keys, which makes the extract much smaller."""
    return materialize(
        aggregate_closure_groups(
            read_table(spark, data_dir, "service_requests"), ["year", *CATEGORY_COLUMNS]
        )
    )


def closure_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model vocabulary: the top 180 services and top 70 agencies by volume in the training years."""
    return get_top_categories(
        build_closure_outcomes(read_table(spark, data_dir, "service_requests"))
    )


def category_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-vocabulary requests per year, which arise as services and agencies are renamed."""
    groups_df = _load_yearly_groups(spark, data_dir)
    return compute_category_drift(groups_df, fit_vocabulary(groups_df))


def closure_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and slow-closure rate of each chronological split, with the class weights."""
    return summarize_splits(_load_closure_groups(spark, data_dir))


def closure_weighted_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn grouped outcomes into weighted, class-balanced examples with rare categories collapsed."""
    return build_weighted_examples(_load_closure_groups(spark, data_dir))


def closure_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature encoding on the training years and sum each encoded feature per split."""
    dataset = _load_request_kinds(spark, data_dir)
    return compute_encoded_totals(dataset.frame, dataset.encoding)


def closure_logistic_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the logistic model of slow closure and publish its coefficients and odds ratios."""
    model = RiskModel.fit(_load_request_kinds(spark, data_dir))
    return publish_coefficients(spark, model, output_dir or new_scratch_path(spark))


def closure_field_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drop-column importance by refitting the logistic model without each submitted field."""
    return compute_field_contributions(_load_request_kinds(spark, data_dir))


def closure_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the slow-closure decision tree and score each observed combination of predictors."""
    return compute_tree_scores(_load_request_kinds(spark, data_dir)).select(
        "split_name",
        *PREDICTORS,
        expr("positive + negative").cast("bigint").alias("n"),
        col("positive").cast("bigint").alias("slow"),
        "leaf_id",
        col("score").alias("probability"),
        "max_depth",
    )


def closure_request_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test-year request for slow closure and flag those at or above the validation-tuned threshold."""
    dataset = _load_request_kinds(spark, data_dir)
    model = RiskModel.fit(dataset)
    if model is None:
        return create_small_df(
            spark,
            [],
            "request_id bigint, probability double, threshold double, flagged boolean",
        )
    requests_df = read_table(spark, data_dir, "service_requests").filter(
        requested_in_years(TEST_WINDOW.years)
    )
    return (
        model.score_requests(requests_df)
        .select("request_id", "probability")
        .distinct()
        .withColumn("threshold", lit(model.best_threshold(dataset)).cast("double"))
        .withColumn("flagged", col("probability") >= col("threshold"))
    )


def closure_risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model's predicted slow-closure rate with the observed test-year rate in each score bin."""
    dataset = _load_request_kinds(spark, data_dir)
    return build_calibration_table(dataset, RiskModel.fit(dataset))


def slow_rate_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish test-year slow-closure rates by service, agency and source, ranking the slowest and fastest services."""
    groups_df = _load_yearly_groups(spark, data_dir)
    return publish_slow_rates(
        groups_df, fit_vocabulary(groups_df), output_dir or new_scratch_path(spark)
    )


def slow_closure_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the closure extract, compare both models on the test year and publish the supporting tables."""
    output_dir = output_dir or new_scratch_path(spark)
    publish_extracts(
        spark, data_dir, f"{output_dir}/extracts", [CLOSURE], keep_finished=False
    )
    return run_closure_study(
        CLOSURE.read(spark, f"{output_dir}/extracts"), output_dir
    ).metrics
