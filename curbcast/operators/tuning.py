"""Model selection helpers. Candidate predictions share one array column, so a single job evaluates them all."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, posexplode

from curbcast.operators.classification import ranking_metrics

# Metrics equal to this many decimals are tied; smaller differences come from Spark's summation order.
TIE_DECIMALS = 12


def mean_absolute_errors(
    df: DataFrame, label_col: str, predictions_col: str
) -> list[float]:
    """Return each candidate's mean absolute error, or an empty list if there are no rows."""
    errors = (
        df.select(
            label_col, posexplode(predictions_col).alias("candidate", "prediction")
        )
        .groupBy("candidate")
        .agg(avg(F.abs(col("prediction") - col(label_col))))
    )
    return [error for _, error in sorted(errors.collect())]


def average_precisions(df: DataFrame, scores_col: str) -> list[float]:
    """Return each candidate's average precision using the `positive` and `negative` weights; empty if `df` is empty."""
    scored_df = df.select(
        "positive",
        "negative",
        lit(1).alias("rows"),
        posexplode(scores_col).alias("candidate", "score"),
    )
    precisions = ranking_metrics(scored_df, ["candidate"]).select("candidate", "pr_auc")
    return [precision for _, precision in sorted(precisions.collect())]


def argmin_first(values: Sequence[float]) -> int:
    """Return the index of the minimum value. Ties resolve to the first index, and empty input returns 0."""
    return min(
        range(len(values)), key=lambda i: round(values[i], TIE_DECIMALS), default=0
    )


def argmax_first(values: Sequence[float]) -> int:
    return argmin_first([-value for value in values])
