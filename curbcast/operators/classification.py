"""Exact weighted metrics for binary classifiers, computed for any number of models at once.

The operators take tallies: rows with a `score`, the `positive` and `negative` class weight at that score,
and the number of scored `rows` they represent. `with_tally_columns` derives these columns from scored rows.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from curbcast.functions.numeric import ratio_or_zero, sum_if
from curbcast.operators.running import with_running_totals

CONFUSION_RATES = ("precision", "recall", "f1", "balanced_accuracy")


def with_tally_columns(
    scored_df: DataFrame, label_col: str, score_col: str, weight_col: str | None = None
) -> DataFrame:
    """Add the tally columns to rows labelled 0 or 1. The weight defaults to 1 if no weight column is given."""
    weight = col(weight_col).cast("double") if weight_col else lit(1.0)
    return scored_df.withColumns(
        {
            "score": col(score_col),
            "positive": weight * col(label_col),
            "negative": weight * (1 - col(label_col)),
            "rows": lit(1),
        }
    )


def score_bucket(score: Column, num_buckets: int) -> Column:
    """Return the score's 1-based bucket index among `num_buckets` equal-width buckets over [0, 1]."""
    return least(floor(score * num_buckets) + 1, lit(num_buckets)).cast("int")


def confusion_matrix_aggregates(threshold: Column | float) -> list[Column]:
    """Return aggregates for `tp`, `fp`, `fn` and `tn`. Scores at or above the threshold are predicted positive."""
    predicted_positive = col("score") >= threshold
    return [
        sum_if(predicted_positive, "positive").alias("tp"),
        sum_if(predicted_positive, "negative").alias("fp"),
        sum_if(~predicted_positive, "positive").alias("fn"),
        sum_if(~predicted_positive, "negative").alias("tn"),
    ]


def confusion_rates() -> dict[str, Column]:
    """Return rates derived from `tp`, `fp`, `fn` and `tn`. Balanced accuracy averages over the classes present."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    sensitivity = try_divide(tp, tp + fn)
    specificity = try_divide(tn, tn + fp)
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "balanced_accuracy": coalesce(
            (sensitivity + specificity) / 2, sensitivity, specificity
        ),
    }


def squared_error() -> Column:
    """Return the weighted squared error of a tally row."""
    return expr("positive * (1 - score) * (1 - score) + negative * score * score")


def brier() -> Column:
    """Return an aggregate for the Brier score, the weighted mean squared error of the scores."""
    return (F.sum(squared_error()) / (F.sum("positive") + F.sum("negative"))).alias(
        "brier"
    )


def prevalence() -> Column:
    """Return an aggregate for the positive class's fraction of the total weight."""
    return (F.sum("positive") / (F.sum("positive") + F.sum("negative"))).alias(
        "prevalence"
    )


def metrics_at_threshold(
    tallies_df: DataFrame, keys: Sequence[Column | str], threshold: float
) -> DataFrame:
    """Compute the confusion matrix, its rates and the Brier score in one aggregation. Supports streaming input."""
    return (
        tallies_df.groupBy(*keys)
        .agg(*confusion_matrix_aggregates(threshold), brier())
        .withColumns(confusion_rates())
    )


def build_score_curve(tallies_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one tally per group and distinct score, with running totals by descending score.

    `tp`, `fp` and `running_rows` cover all scores at or above the row's score.
    `total_positive`, `total_negative` and `total_rows` cover the whole group.
    """
    sum_cols = ("positive", "negative", "rows")
    per_score_df = tallies_df.groupBy(*keys, "score").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    curve_df = with_running_totals(
        per_score_df, keys, "score", sum_cols, descending=True
    )
    return curve_df.withColumnsRenamed(
        {"running_positive": "tp", "running_negative": "fp"}
    )


def roc_auc() -> Column:
    """Aggregate a score curve to ROC AUC: the probability that a positive outscores a negative. Ties count half."""
    concordant_pairs = F.sum(expr("negative * (tp - positive / 2)"))
    auc = try_divide(concordant_pairs, F.sum("positive") * F.sum("negative"))
    return when(auc > 1, 1.0).otherwise(auc).alias("roc_auc")


def average_precision() -> Column:
    """Aggregate a score curve to average precision: the area under the precision-recall curve, not interpolated."""
    auc = ratio_or_zero(F.sum(expr("positive * (tp / (tp + fp))")), F.sum("positive"))
    return least(auc, lit(1.0)).alias("pr_auc")


def ranking_metrics(tallies_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the total weight of each class, `prevalence`, `roc_auc` and `pr_auc` per group."""
    return (
        build_score_curve(tallies_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("positive").alias("positive_weight"),
            F.sum("negative").alias("negative_weight"),
            prevalence(),
            roc_auc(),
            average_precision(),
        )
    )


def roc_auc_intervals(tallies_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `roc_auc`, its `standard_error` and a 95% confidence interval per group. Weights are case counts.

    The variance follows DeLong, DeLong and Clarke-Pearson (1988). It uses each case's placement value, the fraction
    of the other class it is ranked correctly against, which the score curve already provides.
    Requires more than one case of each class.
    """
    positive_placement = (
        "try_divide(total_negative - fp + negative / 2, total_negative)"
    )
    negative_placement = "try_divide(tp - positive / 2, total_positive)"

    def variance_of_mean(placement_expr: str, weight_col: str) -> Column:
        case_count = F.sum(weight_col)
        placement_var = try_divide(
            expr(f"sum({weight_col} * pow({placement_expr}, 2))"), case_count
        ) - F.pow(roc_auc(), 2)
        return when(
            case_count > 1,
            try_divide(greatest(placement_var, lit(0.0)), case_count - 1),
        )

    variance = variance_of_mean(positive_placement, "positive") + variance_of_mean(
        negative_placement, "negative"
    )
    auc = col("roc_auc")
    margin = NormalDist().inv_cdf(0.975) * col("standard_error")
    bounds = {
        "lower_bound": greatest(auc - margin, lit(0.0)),
        "upper_bound": least(auc + margin, lit(1.0)),
    }
    return (
        build_score_curve(tallies_df, keys)
        .groupBy(*keys)
        .agg(roc_auc(), sqrt(variance).alias("standard_error"))
        .withColumns(
            {name: when(margin.isNotNull(), bound) for name, bound in bounds.items()}
        )
    )


def compute_curve_points(tallies_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every point of the precision-recall and ROC curves. A rate is null if its class is absent."""
    return build_score_curve(tallies_df, keys).select(
        *keys,
        "score",
        "tp",
        "fp",
        expr("tp / (tp + fp)").alias("precision"),
        try_divide("tp", "total_positive").alias("recall"),
        try_divide("fp", "total_negative").alias("false_positive_rate"),
    )
