"""Flatten weather responses, which hold daily values in parallel arrays, into one row per site and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    least,
    posexplode,
    struct,
    when,
)

from curbcast.functions.strict_json import parse_json_strict
from curbcast.operators.selection import get_latest_records
from curbcast.plans.ingest.extracts import SITE_WEATHER
from curbcast.session import in_parallel, materialize
from curbcast.sources.published import publish
from curbcast.sources.tables import MEASURE_COLUMNS, SCHEMAS

_MEASURE_ARRAYS = ", ".join(f"{name}: array<double>" for name in MEASURE_COLUMNS)
RESPONSE_SCHEMA = f"struct<daily: struct<time: array<string>, {_MEASURE_ARRAYS}>>"
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
QUARANTINE_SCHEMA = f"{SCHEMAS['weather_responses']}, reason string"

SITE_DAY_KEYS = ("site_id", "weather_date")
# Deduplicate readings by latest fetch time, breaking ties by highest response ID and then last array position.
DEDUP_ORDER_COLUMNS = ("fetched_at", "response_id", "position")


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse valid responses into `daily` arrays. Invalid responses get a `reason` and keep their raw `body`."""
    parsed_df = responses_df.withColumn(
        "answer", parse_json_strict("body", RESPONSE_SCHEMA)
    )
    reason = (
        when(col("body").isNull(), "no_body")
        .when(col("answer").isNull(), "malformed")
        .when(col("answer.daily.time").isNull(), "no_days")
    )
    return parsed_df.select(
        "response_id",
        "site_id",
        "fetched_at",
        when(reason.isNotNull(), col("body")).alias("body"),
        reason.alias("reason"),
        when(reason.isNull(), col("answer.daily")).alias("daily"),
    )


def get_invalid_responses(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNotNull()).drop("daily")


def select_measure(parsed_df: DataFrame, measure: str) -> DataFrame:
    """Prune `daily` to one measure, first truncating dates to the shortest array so the readings are unchanged."""
    dates = F.slice("daily.time", 1, _min_array_size(parsed_df))
    return parsed_df.withColumn(
        "daily", struct(dates.alias("time"), col("daily")[measure].alias(measure))
    )


def _min_array_size(parsed_df: DataFrame) -> Column:
    return least(
        *(
            array_size(col("daily")[name])
            for name in parsed_df.schema["daily"].dataType.names
        )
    )


def explode_daily_readings(
    parsed_df: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Explode each response into one row per position, truncating to its shortest array and dropping invalid dates."""
    daily = col("daily")
    min_size = _min_array_size(parsed_df)
    zipped_readings = arrays_zip(
        *(coalesce(daily[name], array()).alias(name) for name in ("time", *measures))
    )
    raw_date = col("reading.time")
    return (
        parsed_df.select(
            "site_id",
            "fetched_at",
            "response_id",
            posexplode(F.slice(zipped_readings, 1, min_size)).alias(
                "position", "reading"
            ),
        )
        .select(
            "site_id",
            when(raw_date.rlike(DATE_PATTERN), raw_date.try_cast("date")).alias(
                "weather_date"
            ),
            *(f"reading.{name}" for name in measures),
            *DEDUP_ORDER_COLUMNS,
        )
        .filter(col("weather_date").isNotNull())
    )


def get_latest_site_weather(parsed_df: DataFrame) -> DataFrame:
    """Return the latest reading for each site and day. All measures come from that reading, including nulls."""
    latest_df = get_latest_records(
        explode_daily_readings(parsed_df), SITE_DAY_KEYS, DEDUP_ORDER_COLUMNS
    )
    typed_df = latest_df.withColumn("weather_code", col("weather_code").try_cast("int"))
    return typed_df.select(*SITE_DAY_KEYS, *MEASURE_COLUMNS, "response_id")


def publish_site_weather(responses_df: DataFrame, extract_dir: str) -> str:
    """Overwrite the weather extract, since the archive revises past days. Also publish raw and quarantined responses."""
    parsed_df = materialize(parse_responses(responses_df))
    action, *_ = in_parallel(
        responses_df.sparkSession,
        [
            lambda: SITE_WEATHER.renew(get_latest_site_weather(parsed_df), extract_dir),
            lambda: publish(responses_df, f"{extract_dir}/weather_raw", "parquet"),
            lambda: publish(
                get_invalid_responses(parsed_df),
                f"{extract_dir}/weather_quarantine",
                "parquet",
            ),
        ],
    )
    return action
