"""Detect drift between a classifier's monthly scores and its validation scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from curbcast.functions.dates import VALIDATION, in_split
from curbcast.functions.numeric import sum_if
from curbcast.operators.classification import score_bucket
from curbcast.plans.monitoring.logs import CLASSIFIER_KEYS, CLASSIFIER_MONTH_KEYS

NUM_BINS = 10
# Lower bound on bin shares, which keeps the PSI finite when a bin is empty.
MIN_BIN_SHARE = 1e-4
# Conventional PSI cutoff for a significant shift.
PSI_ALERT_THRESHOLD = 0.25


def compute_score_drift(score_counts: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per classifier and month, with validation scores as the baseline.

    A threshold tuned on validation data is only valid while the score distribution is stable. The PSI is null for
    a classifier with no validation scores.
    """
    score_bin = score_bucket(col("score"), NUM_BINS)
    weight = col("positive") + col("negative")
    bin_weights = score_counts.groupBy(
        *CLASSIFIER_MONTH_KEYS, score_bin.alias("band")
    ).agg(
        struct(
            F.sum(weight).alias("weight"),
            sum_if(in_split(VALIDATION), weight).alias("validated"),
        ).alias("sums")
    )
    dense_bins = (
        bin_weights.repartition(*CLASSIFIER_KEYS)
        .groupBy(*CLASSIFIER_MONTH_KEYS)
        .agg(map_from_entries(collect_list(struct("band", "sums"))).alias("by_band"))
        .withColumn("band", explode(sequence(lit(1), lit(NUM_BINS))))
        .selectExpr(
            *CLASSIFIER_MONTH_KEYS,
            "band",
            "by_band[band].weight AS weight",
            "by_band[band].validated AS validated"
        )
        .fillna(0.0)
    )

    def bin_share(weight_col: str, *group_keys: str) -> Column:
        bin_total, group_total = (
            F.sum(weight_col).over(Window.partitionBy(*keys))
            for keys in ([*group_keys, "band"], group_keys)
        )
        return when(
            group_total > 0, greatest(bin_total / group_total, lit(MIN_BIN_SHARE))
        )

    shares = {
        "observed": bin_share("weight", *CLASSIFIER_MONTH_KEYS),
        "expected": bin_share("validated", *CLASSIFIER_KEYS),
    }
    return (
        dense_bins.withColumns(shares)
        .groupBy(*CLASSIFIER_MONTH_KEYS)
        .agg(
            F.sum("weight").alias("total_weight"),
            expr("sum((observed - expected) * ln(observed / expected))").alias(
                "stability_index"
            ),
        )
        .withColumn("drifted", col("stability_index") >= PSI_ALERT_THRESHOLD)
    )
