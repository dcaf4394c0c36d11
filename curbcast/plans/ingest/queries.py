"""Ingest jobs over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from curbcast.plans.ingest.audit import (
    audit_exclusions,
    count_field_changes,
    find_weather_gaps,
)
from curbcast.plans.ingest.extracts import (
    CLOSURE,
    SITE_WEATHER,
    SNOW_DAILY,
    read_community_counts,
)
from curbcast.plans.ingest.pages import load_pages
from curbcast.plans.ingest.run import COMMUNITY_EXTRACTS, publish_extracts, run_ingest
from curbcast.plans.ingest.weather import parse_responses
from curbcast.session import new_scratch_path
from curbcast.sources.tables import read_table


def ingest_all_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the five extracts and their manifest, and return summary statistics for each extract."""
    return run_ingest(spark, data_dir, output_dir or new_scratch_path(spark)).drop(
        "action"
    )


def snow_daily_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the counts of snow and ice requests per day and service."""
    output_dir = output_dir or new_scratch_path(spark)
    publish_extracts(spark, data_dir, output_dir, [SNOW_DAILY])
    return SNOW_DAILY.read(spark, output_dir)


def closure_outcome_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish request counts grouped by the fields known at submission, with the number closed within seven days."""
    output_dir = output_dir or new_scratch_path(spark)
    publish_extracts(spark, data_dir, output_dir, [CLOSURE])
    return CLOSURE.read(spark, output_dir)


def community_year_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each community's yearly request counts, by service and by agency."""
    output_dir = output_dir or new_scratch_path(spark)
    publish_extracts(spark, data_dir, output_dir, COMMUNITY_EXTRACTS)
    return read_community_counts(spark, output_dir)


def weather_response_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one typed row per weather site and day from the raw responses, and quarantine invalid responses."""
    output_dir = output_dir or new_scratch_path(spark)
    publish_extracts(spark, data_dir, output_dir, [SITE_WEATHER])
    return SITE_WEATHER.read(spark, output_dir)


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges to refetch for each weather site because no valid response covers them."""
    return find_weather_gaps(
        parse_responses(read_table(spark, data_dir, "weather_responses"))
    )


def request_pages_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load fetched pages into a typed table, reporting rejected records and offsets with no valid page."""
    return load_pages(
        read_table(spark, data_dir, "request_pages"),
        output_dir or new_scratch_path(spark),
    ).accepted


def request_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw requests, duplicates and data quality issues per year and exclusion rule."""
    return audit_exclusions(read_table(spark, data_dir, "service_requests"))


def submitted_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the fields treated as known at submission are updated later."""
    updates_df, requests_df = (
        read_table(spark, data_dir, name)
        for name in ("request_updates", "service_requests")
    )
    return count_field_changes(updates_df, requests_df)
