"""Drop-column feature importance of the submission-time fields used to predict slow closure."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from curbcast.functions.dates import TEST, in_split
from curbcast.operators.classification import (
    average_precision,
    brier,
    roc_auc,
    build_score_curve,
)
from curbcast.operators.selection import union_by_name
from curbcast.plans.closure.encoding import PREDICTORS
from curbcast.plans.closure.examples import RequestKinds
from curbcast.plans.closure.logistic import RiskModel
from curbcast.session import in_parallel, materialize, create_small_df

NO_OMITTED_FIELD = "none"
FIT_FIELDS = "left_out string, features int, train_objective double"
METRIC_FIELDS = "roc_auc double, pr_auc double, brier double, pr_auc_drop double"


def compute_field_contributions(request_groups: RequestKinds) -> DataFrame:
    """Fit the logistic model with all fields and with each field omitted, and evaluate each fit on the test year.

    The result is empty if the training data lacks either class. Metrics are null if the test year has no requests.
    """
    spark = request_groups.frame.sparkSession
    if not request_groups.factors.has_both_classes:
        return create_small_df(spark, [], f"{FIT_FIELDS}, {METRIC_FIELDS}")

    def fit_without(field: str) -> tuple[tuple, DataFrame]:
        encoding = request_groups.encoding.without(field)
        model = RiskModel.fit(replace(request_groups, encoding=encoding))
        scored_df = model.score(request_groups.frame.filter(in_split(TEST))).withColumn(
            "left_out", lit(field)
        )
        return (field, encoding.feature_count, model.objective), scored_df

    fit_results = in_parallel(
        spark,
        (partial(fit_without, field) for field in (NO_OMITTED_FIELD, *PREDICTORS)),
    )
    curves_df = build_score_curve(
        union_by_name(scored_df for _, scored_df in fit_results), ["left_out"]
    )
    metrics_df = materialize(
        curves_df.groupBy("left_out").agg(roc_auc(), average_precision(), brier())
    )
    baseline_pr_auc = (
        metrics_df.filter(col("left_out") == NO_OMITTED_FIELD)
        .agg(F.max("pr_auc"))
        .first()[0]
    )
    fits_df = create_small_df(
        spark, [summary for summary, _ in fit_results], FIT_FIELDS
    )
    return fits_df.join(metrics_df, "left_out", "left").withColumn(
        "pr_auc_drop", lit(baseline_pr_auc) - col("pr_auc")
    )
