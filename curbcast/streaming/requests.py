"""Streaming jobs that consume new service requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when, year

from curbcast.functions.dates import day_of, in_snow_season
from curbcast.functions.requests import requested_within, status_exclusion_reason
from curbcast.operators.lookup import lookup_join
from curbcast.plans.ingest.extracts import SNOW_DAILY
from curbcast.settings import ANALYSIS_WINDOW, LAST_TRAINING_YEAR
from curbcast.sources.tables import REQUEST_SCHEMA
from curbcast.streaming.job import AppendJob, UpsertJob


class RequestLanding(AppendJob):
    """Deduplicates requests and writes each to `landed`, or to `excluded` with a reason if its status is invalid.

    Both outputs are partitions of the same sink, so each micro-batch commits to them atomically.
    """

    table_name = "requests"
    schema = f"{REQUEST_SCHEMA}, reason string, destination string"
    partition_columns = ("destination",)

    def transform(self, stream: DataFrame) -> DataFrame:
        validated_df = stream.dropDuplicates(["request_id"]).withColumn(
            "reason", status_exclusion_reason()
        )
        return validated_df.withColumn(
            "destination", when(col("reason").isNull(), "landed").otherwise("excluded")
        )

    def result(self) -> DataFrame:
        return (
            self.written()
            .filter(col("destination") == "landed")
            .drop("destination", "reason")
        )

    def excluded(self) -> DataFrame:
        return (
            self.written().filter(col("destination") == "excluded").drop("destination")
        )


def _filter_snow_requests(stream: DataFrame, snow_services: DataFrame) -> DataFrame:
    return lookup_join(stream, snow_services, ["service_name"]).withColumn(
        "request_day", day_of("requested_date")
    )


class SnowCounts(UpsertJob):
    """Maintains the daily snow extract. State is bounded to one count per day and snow service."""

    output_mode = "complete"
    has_bounded_state = True

    def __init__(self, spark: SparkSession, output_dir: str, snow_services: DataFrame):
        super().__init__(spark, output_dir)
        self.snow_services = snow_services
        self.counts = self.table("counts", SNOW_DAILY.schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        snow_requests_df = _filter_snow_requests(
            stream.filter(requested_within(ANALYSIS_WINDOW)), self.snow_services
        )
        return snow_requests_df.groupBy("request_day", "service_name").agg(
            count("*").alias("request_count")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.replace(batch_df)

    def result(self) -> DataFrame:
        return self.counts.read()


class DemandAlerts(UpsertJob):
    """Emits one alert per snow-season day after the training years, when its count first reaches the threshold.

    `alerts` is append-only and records the count at alert time. `counts` holds the latest count for each day.
    """

    output_mode = "complete"
    has_bounded_state = True

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        snow_services: DataFrame,
        threshold: int | None,
    ):
        super().__init__(spark, output_dir)
        self.snow_services = snow_services
        self.threshold = threshold
        counts_schema = "request_day date, request_count bigint"
        self.alerts = self.table(
            "alerts", f"{counts_schema}, demand_threshold bigint, batch_id bigint"
        )
        self.counts = self.table("counts", counts_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        monitored_df = stream.filter(
            (year("requested_date") > LAST_TRAINING_YEAR)
            & in_snow_season("requested_date")
        )
        snow_requests_df = _filter_snow_requests(monitored_df, self.snow_services)
        return snow_requests_df.groupBy("request_day").agg(
            count("*").alias("request_count")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.replace(batch_df)
        new_alerts_df = (
            batch_df.withColumns(
                {"demand_threshold": lit(self.threshold), "batch_id": lit(batch_id)}
            )
            .filter(col("request_count") >= col("demand_threshold"))
            .join(self.alerts.read(), "request_day", "left_anti")
        )
        if not new_alerts_df.isEmpty():
            self.alerts.put_part(str(batch_id), new_alerts_df.to(self.alerts.schema))

    def result(self) -> DataFrame:
        alerts_df = self.alerts.read().select("request_day", "demand_threshold")
        return self.counts.read().join(alerts_df, "request_day")
