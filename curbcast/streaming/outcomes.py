"""Monthly slow-closure rates per agency, updated incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from curbcast.functions.dates import year_month_key, month_start
from curbcast.functions.requests import has_valid_status, is_closed_quickly, or_missing
from curbcast.operators.selection import get_latest_records
from curbcast.plans.ingest.changes import VERSION_ORDER
from curbcast.session import cached
from curbcast.sources.bucketed import BucketedTable
from curbcast.streaming.job import UpsertJob

GROUP = ("month_start", "agency_responsible")
GROUP_KEY_SCHEMA = "month_start date, agency_responsible string"


class ClosureRates(UpsertJob):
    """Maintains `rates`: total and slow counts per request month and agency, for requests with a valid latest status.

    `outcomes` stores each request's current contribution. Each micro-batch retracts its requests' previous outcomes
    from the rates and adds the new ones, avoiding a full recomputation.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        outcomes = self.table(
            "outcomes", f"request_id bigint, {GROUP_KEY_SCHEMA}, slow bigint"
        )
        self.outcomes = BucketedTable(
            outcomes, "request_id", year_month_key("month_start")
        )
        self.rates = self.table(
            "rates", f"{GROUP_KEY_SCHEMA}, n bigint, slow bigint, slow_rate double"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        outcome = struct(
            month_start("requested_date").alias("month_start"),
            or_missing("agency_responsible"),
            (~is_closed_quickly()).cast("bigint").alias("slow"),
        )
        versions_df = stream.select(
            "request_id",
            *VERSION_ORDER,
            when(has_valid_status(), outcome).alias("outcome"),
        )
        return get_latest_records(versions_df, ["request_id"], VERSION_ORDER)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.dropna(subset="outcome").select("request_id", "outcome.*")
        with cached(self.outcomes.matching(batch_df)) as previous_df:
            # Commit the rates first, tagged with the batch ID, so a replay only repeats the idempotent outcomes upsert.
            if self.rates.current().notes.get("batch_id") != batch_id:
                self.rates.replace(
                    _apply_rate_deltas(self.rates.read(), previous_df, new_df),
                    notes={"batch_id": batch_id},
                )
            if partitions := self.outcomes.parts_of(previous_df.unionByName(new_df)):
                self.outcomes.exchange(partitions, batch_df, new_df)

    def result(self) -> DataFrame:
        return self.rates.read()


def _apply_rate_deltas(
    rates_df: DataFrame, previous_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    return (
        rates_df.select(*GROUP, "n", "slow")
        .union(previous_df.select(*GROUP, lit(-1), -col("slow")))
        .union(new_df.select(*GROUP, lit(1), "slow"))
        .groupBy(*GROUP)
        .agg(F.sum("n").alias("n"), F.sum("slow").alias("slow"))
        .filter("n > 0")
        .withColumn("slow_rate", col("slow") / col("n"))
    )
