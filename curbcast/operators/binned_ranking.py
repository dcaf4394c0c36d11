"""Approximate ROC-AUC and average precision from score histograms, with guaranteed error bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, desc, floor, least, lit, pi, sqrt, when

from curbcast.functions.numeric import ratio_or_zero, sum_if
from curbcast.operators.classification import (
    prevalence,
    ranking_metrics,
    roc_auc,
    squared_error,
)
from curbcast.operators.lookup import lookup_join
from curbcast.session import materialize

NUM_BINS = 4096
ROC_AUC_TOLERANCE = 0.004
PR_AUC_TOLERANCE = 0.008


def estimate_ranking_metrics(
    score_counts: DataFrame, keys: Sequence[str], num_bins: int = NUM_BINS
) -> DataFrame:
    """Compute exact `total_weight`, `prevalence` and `brier`, and `roc_auc` and `pr_auc` within tolerance, per group.

    Scores must be in [0, 1]. A single aggregation into bins replaces sorting all scores. Only the order within
    each bin is lost, so the histogram also provides an error bound. Groups whose scores are too concentrated
    to meet the tolerances fall back to the exact computation.
    """
    estimates = materialize(_estimate_from_histogram(score_counts, keys, num_bins))
    columns = [*keys, "total_weight", "prevalence", "brier", "roc_auc", "pr_auc"]
    within_tolerance = (col("roc_auc_error") <= ROC_AUC_TOLERANCE) & (
        col("pr_auc_error") <= PR_AUC_TOLERANCE
    )
    fallback_groups = estimates.filter(~within_tolerance).drop("roc_auc", "pr_auc")
    if fallback_groups.isEmpty():
        return estimates.select(columns)
    exact = ranking_metrics(
        lookup_join(score_counts, fallback_groups.select(*keys), keys), keys
    )
    recomputed = fallback_groups.join(
        exact.select(*keys, "roc_auc", "pr_auc"), list(keys)
    )
    return (
        estimates.filter(within_tolerance)
        .select(columns)
        .unionByName(recomputed.select(columns))
    )


def _estimate_from_histogram(
    score_counts: DataFrame, keys: Sequence[str], num_bins: int
) -> DataFrame:
    # The arcsine transform narrows the bins near 0 and 1, where scores for rare outcomes concentrate.
    score_bin = floor(asin(sqrt("score")) * 2 / pi() * num_bins)
    histogram = score_counts.groupBy(*keys, score_bin.alias("bin")).agg(
        F.sum("positive").alias("positive"),
        F.sum("negative").alias("negative"),
        F.sum(squared_error()).alias("squared_error"),
        (F.min("score") < F.max("score")).alias("mixed"),
    )
    desc_window = Window.partitionBy(*keys).orderBy(desc("bin"))
    curve = histogram.withColumns(
        {
            "tp": F.sum("positive").over(desc_window),
            "fp": F.sum("negative").over(desc_window),
        }
    )

    positive, negative, tp, fp, mixed = map(
        col, ("positive", "negative", "tp", "fp", "mixed")
    )
    # In a bin with multiple distinct scores, precision is highest if its positives rank first and lowest if last.
    max_precision = ratio_or_zero(tp, tp + (fp - negative))
    min_precision = ratio_or_zero(tp - positive, (tp - positive) + fp)
    precision = when(mixed, (max_precision + min_precision) / 2).otherwise(
        tp / (tp + fp)
    )
    total_positive = F.sum(positive)
    total_negative = F.sum(negative)
    return curve.groupBy(*keys).agg(
        (total_positive + total_negative).alias("total_weight"),
        prevalence(),
        (F.sum("squared_error") / (total_positive + total_negative)).alias("brier"),
        roc_auc(),
        least(
            ratio_or_zero(F.sum(positive * precision), total_positive), lit(1.0)
        ).alias("pr_auc"),
        ratio_or_zero(
            sum_if(mixed, positive * negative / 2), total_positive * total_negative
        ).alias("roc_auc_error"),
        ratio_or_zero(
            sum_if(mixed, positive * (max_precision - min_precision) / 2),
            total_positive,
        ).alias("pr_auc_error"),
    )
