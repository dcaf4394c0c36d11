"""Extract definitions: compact aggregates of the service requests table. Studies read only these extracts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, year

from curbcast.functions.dates import day_of, sunday_first_weekday
from curbcast.functions.requests import (
    CATEGORY_COLUMNS,
    has_valid_status,
    is_closed_quickly,
    requested_in_years,
    requested_within,
)
from curbcast.settings import ANALYSIS_WINDOW, CLOSURE_WINDOW, PROFILE_YEARS
from curbcast.sources.published import PublishedTable
from curbcast.sources.tables import MEASURE_SCHEMA, SCHEMAS

CLOSURE_KEYS = ("year", "month", "day_of_week", *CATEGORY_COLUMNS)
COMMUNITY_KEYS = ("year", "comm_code", "comm_name")

MAX_FILTERED_SERVICES = 1000

KEPT, WRITTEN = "kept", "written"


class ExtractSpec(NamedTuple):
    """The directory name and declared schema of a CSV extract."""

    name: str
    schema: str

    def table(self, spark: SparkSession, extract_dir: str) -> PublishedTable:
        return PublishedTable(spark, f"{extract_dir}/{self.name}", self.schema, "csv")

    def read(self, spark: SparkSession, extract_dir: str) -> DataFrame:
        return self.table(spark, extract_dir).read()

    def renew(self, df: DataFrame, extract_dir: str) -> str:
        """Atomically overwrite the extract. Raises an error if `df` is empty."""
        self.table(df.sparkSession, extract_dir).replace(df, require_rows=True)
        return WRITTEN

    def publish_once(self, df: DataFrame, extract_dir: str) -> str:
        """Like `renew`, but skip the write without evaluating `df` if the extract is already complete."""
        return (
            KEPT
            if self.table(df.sparkSession, extract_dir).is_finished()
            else self.renew(df, extract_dir)
        )


SNOW_DAILY = ExtractSpec(
    "snow_daily", "request_day date, service_name string, request_count bigint"
)
CLOSURE = ExtractSpec(
    "closure",
    "year int, month int, day_of_week int, source string, service_name string, "
    "agency_responsible string, location_type string, n bigint, quick bigint",
)
COMMUNITY_BY_DIMENSION = {
    dimension: ExtractSpec(
        name,
        f"year int, comm_code string, comm_name string, {dimension} string, n bigint",
    )
    for dimension, name in [
        ("service_name", "community_service"),
        ("agency_responsible", "community_agency"),
    ]
}
SITE_WEATHER = ExtractSpec(
    "weather",
    f"site_id bigint, weather_date date, {MEASURE_SCHEMA}, response_id bigint",
)
CENTRE_WEATHER = ExtractSpec("weather_daily", SCHEMAS["weather_daily"])


def count_daily_snow_requests(
    requests_df: DataFrame, snow_services_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Count snow and ice requests per day and service within the analysis window, regardless of status."""
    counts_df = (
        requests_df.filter(requested_within(ANALYSIS_WINDOW))
        .groupBy(
            day_of("requested_date").alias("request_day"), "service_name", *extra_keys
        )
        .agg(count("*").alias("request_count"))
    )
    # A short service list becomes a filter that is pushed down to the scan. A long one is semi-joined after
    # aggregation, which avoids skew because a dominant service is already reduced to one row per group.
    service_names = [
        name
        for (name,) in snow_services_df.select("service_name").take(
            MAX_FILTERED_SERVICES + 1
        )
    ]
    if len(service_names) <= MAX_FILTERED_SERVICES:
        return counts_df.filter(col("service_name").isin(service_names))
    return counts_df.join(snow_services_df, "service_name", "left_semi").select(
        counts_df.columns
    )


def with_submission_date_parts(requests_df: DataFrame) -> DataFrame:
    return requests_df.withColumns(
        {
            "year": year("requested_date"),
            "month": month("requested_date"),
            "day_of_week": sunday_first_weekday("requested_date"),
        }
    )


def build_closure_outcomes(requests_df: DataFrame) -> DataFrame:
    """Return the unaggregated requests for the closure extract, with the extract's columns added and `n` = 1.

    Callers that only sum `n` and `quick` can use these rows directly and avoid the extract's shuffle.
    """
    eligible_df = with_submission_date_parts(
        requests_df.filter(requested_within(CLOSURE_WINDOW) & has_valid_status())
    )
    return eligible_df.withColumns(
        {"n": lit(1).cast("bigint"), "quick": is_closed_quickly().cast("bigint")}
    )


def aggregate_closure_groups(
    requests_df: DataFrame, keys: Sequence[str] = CLOSURE_KEYS
) -> DataFrame:
    """Count all requests (`n`) and those closed within the time limit (`quick`) by fields known at submission."""
    return (
        build_closure_outcomes(requests_df)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), F.sum("quick").alias("quick"))
    )


def filter_community_requests(requests_df: DataFrame) -> DataFrame:
    is_eligible = (
        requested_in_years(PROFILE_YEARS)
        & has_valid_status()
        & col("comm_code").isNotNull()
    )
    return requests_df.filter(is_eligible).withColumn("year", year("requested_date"))


def count_community_requests(requests_df: DataFrame, *dimensions: str) -> DataFrame:
    """Count requests by year, community and the given category columns."""
    return (
        filter_community_requests(requests_df)
        .groupBy(*COMMUNITY_KEYS, *dimensions)
        .agg(count("*").alias("n"))
    )


def read_community_counts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read and union both published community extracts, with `dimension` and `category` columns."""
    service_counts_df, agency_counts_df = (
        extract.read(spark, extract_dir).select(
            lit(dimension).alias("dimension"),
            *COMMUNITY_KEYS,
            col(dimension).alias("category"),
            "n",
        )
        for dimension, extract in COMMUNITY_BY_DIMENSION.items()
    )
    return service_counts_df.unionByName(agency_counts_df)
