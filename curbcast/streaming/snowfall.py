"""Daily and rolling three-day snowfall per site, updated incrementally from new and revised weather responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_add, explode, year

from curbcast.operators.selection import get_latest_records
from curbcast.operators.series import trailing_sum
from curbcast.plans.ingest.weather import (
    QUARANTINE_SCHEMA,
    DEDUP_ORDER_COLUMNS,
    SITE_DAY_KEYS,
    get_invalid_responses,
    explode_daily_readings,
    select_measure,
    parse_responses,
)
from curbcast.sources.bucketed import BucketedTable, in_period, period_of
from curbcast.streaming.job import UpsertJob

ROLLING_WINDOW_DAYS = 3
INITIAL_SITE_BUCKETS = 8


class SiteSnowfall(UpsertJob):
    """Upserts readings into `site_days` (partitioned by year, bucketed by site) and quarantines invalid responses.

    Each row stores the deduplication ordering columns of its latest reading, so no state store is needed.
    """

    has_state_store = False

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA)
        site_days = self.table(
            "site_days",
            "site_id bigint, weather_date date, snowfall_sum double, snowfall_3day double, "
            "fetched_at timestamp_ntz, response_id bigint, position int",
        )
        self.site_days = BucketedTable(
            site_days, "site_id", year("weather_date"), INITIAL_SITE_BUCKETS
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Prune early: each micro-batch is cached with all its columns, regardless of which ones `store` reads.
        return select_measure(parse_responses(stream), "snowfall_sum")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = get_invalid_responses(batch_df)
        if not invalid_df.isEmpty():
            self.quarantine.put_part(str(batch_id), invalid_df)
        readings_df = explode_daily_readings(batch_df, ["snowfall_sum"])
        # A reading also affects the following days' rolling sums, and a year's first windows need the previous year.
        affected_df = _explode_site_days(
            readings_df,
            col("weather_date"),
            date_add("weather_date", ROLLING_WINDOW_DAYS - 1),
        )
        affected_partitions = self.site_days.parts_of(affected_df)
        if not affected_partitions:
            return
        lookback_partitions = {
            in_period(partition, int(period_of(partition)) - 1)
            for partition in affected_partitions
        }
        existing_df = self.site_days.stored.read(
            affected_partitions | lookback_partitions
        )
        latest_df = get_latest_records(
            existing_df.drop("snowfall_3day").unionByName(readings_df),
            SITE_DAY_KEYS,
            DEDUP_ORDER_COLUMNS,
        )
        rolling_sum = trailing_sum(
            "snowfall_sum", ROLLING_WINDOW_DAYS, "weather_date", ["site_id"]
        )
        updated_df = latest_df.withColumn("snowfall_3day", rolling_sum)
        self.site_days.rewrite(
            affected_partitions,
            updated_df.filter(self.site_days.part().isin(affected_partitions)),
        )

    def result(self) -> DataFrame:
        return self.site_days.read().drop(*DEDUP_ORDER_COLUMNS)


def _explode_site_days(site_days_df: DataFrame, *date_cols: Column) -> DataFrame:
    return site_days_df.select(
        "site_id", explode(array(*date_cols)).alias("weather_date")
    )
