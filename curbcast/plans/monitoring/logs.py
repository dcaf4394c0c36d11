"""Filter the prediction logs to records that are valid for evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from curbcast.functions.dates import month_start
from curbcast.operators.classification import with_tally_columns

CLASSIFIER_KEYS = ("question", "model_name")
CLASSIFIER_SPLIT_KEYS = (*CLASSIFIER_KEYS, "split_name")
CLASSIFIER_MONTH_KEYS = (*CLASSIFIER_KEYS, "month_start")

DEFAULT_THRESHOLD = 0.5


def _is_finite(col_name: str) -> Column:
    # Spark orders NaN above infinity, so this excludes NaN too.
    return F.abs(col_name) < float("inf")


def build_score_counts(risk_scores: DataFrame) -> DataFrame:
    """Build weighted class counts from rows with a binary label, a score in [0, 1] and a finite positive weight.

    A null weight defaults to 1.
    """
    weighted_scores = risk_scores.withColumns(
        {
            "weight": coalesce("weight", lit(1.0)),
            "month_start": month_start("scored_at"),
        }
    )
    is_valid = (
        col("y").isin(0, 1)
        & col("score").between(0, 1)
        & (col("weight") > 0)
        & _is_finite("weight")
    )
    return with_tally_columns(weighted_scores.filter(is_valid), "y", "score", "weight")


def filter_valid_forecasts(count_forecasts: DataFrame) -> DataFrame:
    """Keep rows with a finite, non-negative actual count and a finite prediction."""
    return count_forecasts.filter(
        (col("y") >= 0) & _is_finite("y") & _is_finite("prediction")
    )
