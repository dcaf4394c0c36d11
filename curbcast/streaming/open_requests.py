"""Streaming jobs that track and score open requests from the change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, struct, when

from curbcast.functions.dates import day_of, year_month_key
from curbcast.functions.requests import has_valid_status
from curbcast.operators.selection import get_latest_records
from curbcast.plans.closure.logistic import RiskModel
from curbcast.plans.ingest.changes import VERSION_ORDER
from curbcast.settings import QUICK_CLOSURE_DAYS
from curbcast.sources.bucketed import BucketedTable
from curbcast.streaming.job import AppendJob, UpsertJob

OPEN_REQUEST_SCHEMA = "request_id bigint, requested_date timestamp_ntz, service_name string, agency_responsible string, comm_code string"


class OverdueRequests(UpsertJob):
    """Maintains the `backlog` of open requests and an as-of date, from which overdue requests are derived.

    The as-of date is the latest event date in the feed, not wall-clock time, so replays are deterministic.
    `days_open` is computed at read time, so advancing the date rewrites no data.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        backlog = self.table("backlog", OPEN_REQUEST_SCHEMA)
        self.backlog = BucketedTable(
            backlog, "request_id", year_month_key("requested_date")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # For requests that are not open, the state only needs the ordering columns of the latest version.
        is_open = col("closed_date").isNull() & has_valid_status()
        open_record = when(is_open, struct(*self.backlog.stored.schema.names)).alias(
            "if_open"
        )
        return get_latest_records(
            stream.select("request_id", *VERSION_ORDER, open_record),
            ["request_id"],
            VERSION_ORDER,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        max_update_date = batch_df.agg(F.max(day_of("updated_date"))).first()[0]
        if max_update_date is None:
            return
        open_df = batch_df.dropna(subset="if_open").select("if_open.*")
        partitions = self.backlog.parts_of(
            self.backlog.matching(batch_df).unionByName(open_df)
        )
        self.backlog.exchange(
            partitions,
            batch_df,
            open_df,
            today=str(max(max_update_date, self._today())),
        )

    def result(self) -> DataFrame:
        days_open = datediff(
            lit(str(self._today())).cast("date"), day_of("requested_date")
        )
        return (
            self.backlog.read()
            .withColumn("days_open", days_open)
            .filter(days_open > QUICK_CLOSURE_DAYS)
        )

    def _today(self) -> date:
        return date.fromisoformat(self.backlog.notes().get("today", str(date.min)))


class RiskScoring(AppendJob):
    """Appends one slow-closure probability to `scores` for each distinct update that leaves its request open."""

    table_name = "scores"
    schema = "update_id bigint, request_id bigint, probability double"

    def __init__(self, spark: SparkSession, output_dir: str, model_path: str):
        super().__init__(spark, output_dir)
        self.model_path = model_path

    def transform(self, stream: DataFrame) -> DataFrame:
        scored_df = RiskModel.load(self.spark, self.model_path).score_requests(
            stream.filter(col("closed_date").isNull())
        )
        return scored_df.select(
            "update_id", "request_id", "probability"
        ).dropDuplicates(["update_id"])

    def result(self) -> DataFrame:
        return self.written()
