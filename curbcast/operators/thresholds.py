"""Decision threshold selection on the validation split and evaluation on the test split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    percentile_approx,
    posexplode,
    when,
)

from curbcast.functions.dates import TEST, VALIDATION, in_split
from curbcast.functions.numeric import vector_literal
from curbcast.operators.classification import (
    CONFUSION_RATES,
    average_precision,
    brier,
    confusion_rates,
    confusion_matrix_aggregates,
    roc_auc,
    build_score_curve,
)
from curbcast.operators.lookup import lookup_join
from curbcast.operators.running import Levels, quantiles_from_ranks
from curbcast.operators.selection import row_number_per_group

# Candidate thresholds are the score quantiles at 160 evenly spaced levels from 0.02 to 0.98.
CANDIDATE_QUANTILE_LEVELS = Levels.from_percent(lowest=2, highest=98, steps=160)

HOLDOUT_METRICS = ("threshold", "roc_auc", "pr_auc", "brier", *CONFUSION_RATES)


def sweep_thresholds(score_curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute F1 and balanced accuracy for each distinct candidate threshold and flag the best for each metric.

    Ties go to the lowest threshold. A candidate yields the same predictions as the nearest score at or above it,
    so its confusion matrix is taken from the score curve instead of being recomputed.
    """
    ranked_df = score_curve.withColumnRenamed("score", "value").withColumn(
        "rows_below", expr("total_rows - running_rows")
    )
    operating_point = when(
        col("quantile") <= col("lower.value"), col("lower")
    ).otherwise(col("upper"))
    candidates = (
        quantiles_from_ranks(ranked_df, keys, CANDIDATE_QUANTILE_LEVELS)
        .select(
            *keys,
            "step",
            col("quantile").alias("threshold"),
            operating_point.alias("point"),
        )
        .repartition(*keys)
        .groupBy(
            *keys,
            "threshold",
            "point.tp",
            "point.fp",
            "point.total_positive",
            "point.total_negative",
        )
        .agg(F.min("step").alias("step"))
        .withColumns(
            {"fn": expr("total_positive - tp"), "tn": expr("total_negative - fp")}
        )
        .withColumns(confusion_rates())
    )
    return candidates.select(
        *keys,
        "step",
        "threshold",
        "f1",
        "balanced_accuracy",
        (row_number_per_group(keys, desc("f1"), "threshold") == 1).alias("best_f1"),
        (row_number_per_group(keys, desc("balanced_accuracy"), "threshold") == 1).alias(
            "best_balanced"
        ),
    )


def select_best_thresholds(score_curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `threshold` with the highest F1 for each group."""
    return (
        sweep_thresholds(score_curve, keys).filter("best_f1").select(*keys, "threshold")
    )


def evaluate_on_holdout(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select a threshold on the validation split and compute test metrics, for groups present in both splits."""
    score_curve = build_score_curve(
        scored_df.filter(in_split(VALIDATION, TEST)), [*keys, "split_name"]
    )
    thresholds = select_best_thresholds(score_curve.filter(in_split(VALIDATION)), keys)
    return (
        lookup_join(score_curve.filter(in_split(TEST)), thresholds, keys)
        .groupBy(*keys, "threshold")
        .agg(
            roc_auc(),
            average_precision(),
            brier(),
            *confusion_matrix_aggregates(col("threshold")),
        )
        .withColumns(confusion_rates())
        .select(*keys, *HOLDOUT_METRICS)
    )


def estimate_candidate_thresholds(
    scored_df: DataFrame, keys: Sequence[str], accuracy: int = 5000
) -> DataFrame:
    """Estimate candidate thresholds from unaggregated scores with a mergeable sketch (rank error <= 1 / accuracy)."""
    levels = vector_literal(CANDIDATE_QUANTILE_LEVELS.values())
    return (
        scored_df.groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            percentile_approx("score", levels, accuracy).alias("thresholds"),
        )
        .select(*keys, "row_count", posexplode("thresholds").alias("step", "threshold"))
        .select(
            *keys,
            "step",
            "row_count",
            levels[col("step")].alias("quantile_level"),
            "threshold",
        )
    )
