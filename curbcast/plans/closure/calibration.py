"""Probability calibration report for the risk model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbcast.functions.dates import TEST, in_split
from curbcast.operators.classification import score_bucket
from curbcast.plans.closure.examples import RequestKinds
from curbcast.plans.closure.logistic import RiskModel
from curbcast.session import create_small_df

NUM_BINS = 20

CALIBRATION_SCHEMA = "band int, n bigint, slow bigint, slow_rate double, expected_rate double, mean_score double"


def build_calibration_table(
    request_groups: RequestKinds, model: RiskModel | None
) -> DataFrame:
    """Bin test-year requests by predicted probability and compare the expected and observed slow-closure rates.

    Class balancing scales the odds of every score by a constant factor. `expected_rate` corrects for that
    factor; `mean_score` is the uncorrected model output.
    """
    if model is None:
        return create_small_df(
            request_groups.frame.sparkSession, [], CALIBRATION_SCHEMA
        )
    score = col("score")
    request_count = col("positive") + col("negative")
    corrected_score = score / (
        score
        + (1 - score) * (request_groups.factors.slow / request_groups.factors.quick)
    )
    return (
        model.score(request_groups.frame.filter(in_split(TEST)))
        .groupBy(score_bucket(corrected_score, NUM_BINS).alias("band"))
        .agg(
            F.sum(request_count).cast("bigint").alias("n"),
            F.sum("positive").cast("bigint").alias("slow"),
            (F.sum("positive") / F.sum(request_count)).alias("slow_rate"),
            (F.sum(request_count * corrected_score) / F.sum(request_count)).alias(
                "expected_rate"
            ),
            (F.sum(request_count * score) / F.sum(request_count)).alias("mean_score"),
        )
    )
