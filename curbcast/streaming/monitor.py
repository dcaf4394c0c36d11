"""Monthly metrics for deployed classifiers, updated incrementally as scored outcomes arrive."""

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators.classification import metrics_at_threshold
from curbcast.plans.monitoring.logs import (
    CLASSIFIER_MONTH_KEYS,
    DEFAULT_THRESHOLD,
    build_score_counts,
)
from curbcast.streaming.job import UpsertJob


class ModelMonitor(UpsertJob):
    """Maintains `metrics`: confusion counts, F1 and Brier score per classifier and month, from deduplicated scores."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.metrics = self.table(
            "metrics",
            "question string, model_name string, month_start date, "
            "tp double, fp double, fn double, tn double, f1 double, brier double",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        scores_df = build_score_counts(stream).select(
            "score_id", *CLASSIFIER_MONTH_KEYS, "score", "positive", "negative"
        )
        return metrics_at_threshold(
            scores_df.dropDuplicates(["score_id"]),
            CLASSIFIER_MONTH_KEYS,
            DEFAULT_THRESHOLD,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.metrics.replace(batch_df)

    def result(self) -> DataFrame:
        return self.metrics.read()
