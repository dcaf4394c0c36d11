"""Ingest orchestration. Remaining work is determined from the output directory alone, so it is safe to rerun."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, sort_array

from curbcast.operators.selection import union_by_name
from curbcast.plans.ingest.extracts import (
    CENTRE_WEATHER,
    CLOSURE,
    COMMUNITY_BY_DIMENSION,
    SITE_WEATHER,
    SNOW_DAILY,
    ExtractSpec,
    aggregate_closure_groups,
    count_community_requests,
    count_daily_snow_requests,
)
from curbcast.plans.ingest.weather import publish_site_weather
from curbcast.session import in_parallel
from curbcast.settings import ANALYSIS_WINDOW, CLOSURE_WINDOW
from curbcast.sources.published import PublishedTable
from curbcast.sources.tables import read_table

COMMUNITY_EXTRACTS = tuple(COMMUNITY_BY_DIMENSION.values())
INGEST_EXTRACTS = (SNOW_DAILY, CLOSURE, *COMMUNITY_EXTRACTS, SITE_WEATHER)
STUDY_EXTRACTS = (SNOW_DAILY, CLOSURE, *COMMUNITY_EXTRACTS, CENTRE_WEATHER)

MANIFEST_SCHEMA = "analysis_window array<date>, closure_window array<date>, snow_services array<string>, extracts array<string>"


def publish_extracts(
    spark: SparkSession,
    data_dir: str,
    extract_dir: str,
    extracts: Collection[ExtractSpec],
    keep_finished: bool = True,
) -> list[str]:
    """Publish the given extracts in parallel and return whether each was kept or written.

    With `keep_finished`, completed request extracts are skipped so that an ingest can resume. Studies disable it
    because their results must reflect their own input. Weather extracts are always overwritten.
    """
    read = partial(read_table, spark, data_dir)

    def publish(extract: ExtractSpec, df: DataFrame) -> str:
        return (
            extract.publish_once(df, extract_dir)
            if keep_finished
            else extract.renew(df, extract_dir)
        )

    def publish_community(dimension: str) -> str:
        return publish(
            COMMUNITY_BY_DIMENSION[dimension],
            count_community_requests(read("service_requests"), dimension),
        )

    tasks: dict[ExtractSpec, Callable[[], str]] = {
        SNOW_DAILY: lambda: publish(
            SNOW_DAILY,
            count_daily_snow_requests(read("service_requests"), read("snow_services")),
        ),
        CLOSURE: lambda: publish(
            CLOSURE, aggregate_closure_groups(read("service_requests"))
        ),
        **{
            extract: partial(publish_community, dimension)
            for dimension, extract in COMMUNITY_BY_DIMENSION.items()
        },
        SITE_WEATHER: lambda: publish_site_weather(
            read("weather_responses"), extract_dir
        ),
        CENTRE_WEATHER: lambda: CENTRE_WEATHER.renew(
            read("weather_daily"), extract_dir
        ),
    }
    return in_parallel(spark, (tasks[extract] for extract in extracts))


def get_manifest_table(spark: SparkSession, extract_dir: str) -> PublishedTable:
    return PublishedTable(spark, f"{extract_dir}/manifest", MANIFEST_SCHEMA, "json")


def run_ingest(
    spark: SparkSession,
    data_dir: str,
    extract_dir: str,
    extracts: Collection[ExtractSpec] = INGEST_EXTRACTS,
) -> DataFrame:
    """Publish the extracts, then the manifest. Return the action taken and summary statistics for each extract."""
    actions = publish_extracts(spark, data_dir, extract_dir, extracts)
    manifest_df = read_table(spark, data_dir, "snow_services").agg(
        lit(list(ANALYSIS_WINDOW)).alias("analysis_window"),
        lit(list(CLOSURE_WINDOW)).alias("closure_window"),
        sort_array(collect_set("service_name")).alias("snow_services"),
        lit([extract.name for extract in extracts]).alias("extracts"),
    )
    get_manifest_table(spark, extract_dir).replace(manifest_df)
    return union_by_name(
        _summarize_extract(extract.read(spark, extract_dir), extract.name, action)
        for extract, action in zip(extracts, actions, strict=True)
    )


def _summarize_extract(df: DataFrame, extract_name: str, action: str) -> DataFrame:
    df = df.withColumnsRenamed(
        {
            "request_day": "day",
            "weather_date": "day",
            "time": "day",
            "request_count": "n",
        }
    )
    year = F.year("day") if "day" in df.columns else col("year")
    request_total = F.sum("n") if "n" in df.columns else lit(None).cast("bigint")
    return df.agg(
        lit(extract_name).alias("extract_name"),
        lit(action).alias("action"),
        count("*").alias("row_count"),
        request_total.alias("request_total"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
    )
