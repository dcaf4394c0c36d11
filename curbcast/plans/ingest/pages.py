"""Load fetched JSON pages of requests into a typed table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, forall, min_by, posexplode, when

from curbcast.functions.strict_json import parse_json_strict
from curbcast.session import in_parallel, materialize
from curbcast.sources.published import publish
from curbcast.sources.tables import (
    REQUEST_COLUMNS,
    REQUEST_STRING_COLUMNS,
    REQUEST_TIMESTAMP_COLUMNS,
)

# The portal returns every value as a string, with timestamps formatted like 2021-03-04T05:06:07.000.
PAGE_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: string' for name in REQUEST_COLUMNS)}>>"
)
ID_PATTERN = r"\A\d+\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}\z"


class PageLoadResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame
    missing_offsets: DataFrame


def get_first_valid_pages(pages_df: DataFrame) -> DataFrame:
    """Return each offset's number of `attempts` and the `records` of the first that parses as an array of objects."""
    parsed_df = pages_df.select(
        "page_offset",
        "page_id",
        parse_json_strict("body", PAGE_SCHEMA).alias("records"),
    )
    is_valid = forall("records", lambda record: record.isNotNull())
    return parsed_df.groupBy("page_offset").agg(
        count("*").alias("attempts"),
        min_by("records", when(is_valid, col("page_id"))).alias("records"),
    )


def parse_page_records(valid_pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per record, with typed fields, the `raw` strings and a rejection `reason` if invalid."""

    def parse_field(name: str, pattern: str, data_type: str) -> Column:
        raw_value = col("raw")[name]
        return when(raw_value.rlike(pattern), raw_value.try_cast(data_type)).alias(name)

    rejection_reasons = [
        *(
            when(col("raw")[name].isNull(), f"missing_{name}")
            for name in ("request_id", "requested_date")
        ),
        *(
            when(
                col("raw")[name].isNotNull() & col(name).isNull(), f"unreadable_{name}"
            )
            for name in ("request_id", *REQUEST_TIMESTAMP_COLUMNS)
        ),
    ]
    return (
        valid_pages_df.select(
            "page_offset", posexplode("records").alias("position", "raw")
        )
        .select(
            "page_offset",
            (col("position") + 1).alias("record_number"),
            parse_field("request_id", ID_PATTERN, "bigint"),
            *(
                parse_field(name, TIMESTAMP_PATTERN, "timestamp_ntz")
                for name in REQUEST_TIMESTAMP_COLUMNS
            ),
            *(f"raw.{name}" for name in REQUEST_STRING_COLUMNS),
            "raw",
        )
        .withColumn("reason", coalesce(*rejection_reasons))
    )


def load_pages(pages_df: DataFrame, output_dir: str) -> PageLoadResult:
    """Publish the accepted records, the rejected records with their reason, and the offsets to refetch.

    The two reports are written first so that they are available for debugging if the load fails because no
    records were accepted.
    """
    valid_pages_df = materialize(get_first_valid_pages(pages_df))
    records_df = parse_page_records(valid_pages_df)
    rejected_df = records_df.filter(col("reason").isNotNull()).select(
        "page_offset", "record_number", "reason", "raw"
    )
    missing_offsets_df = valid_pages_df.filter(col("records").isNull()).select(
        "page_offset", "attempts"
    )
    reports = in_parallel(
        pages_df.sparkSession,
        [
            lambda: publish(rejected_df, f"{output_dir}/rejected_records", "parquet"),
            lambda: publish(missing_offsets_df, f"{output_dir}/missing_offsets"),
        ],
    )
    accepted_df = records_df.filter(col("reason").isNull()).drop("raw", "reason")
    return PageLoadResult(
        publish(
            accepted_df, f"{output_dir}/page_requests", "parquet", require_rows=True
        ),
        *reports,
    )
