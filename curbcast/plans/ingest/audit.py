"""Data quality checks on the raw inputs: excluded rows, changes after submission and coverage gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    when,
    xxhash64,
    year,
)

from curbcast.functions.dates import month_start
from curbcast.functions.requests import CATEGORY_COLUMNS, status_exclusion_reason
from curbcast.operators.series import lag_rows
from curbcast.plans.ingest.weather import explode_daily_readings
from curbcast.session import repartition_by_keys
from curbcast.settings import ANALYSIS_WINDOW

SUBMITTED_FIELDS = ("requested_date", *CATEGORY_COLUMNS, "comm_code")


def audit_exclusions(requests_df: DataFrame) -> DataFrame:
    """Count total rows, duplicates and data quality issues per year and first matching exclusion rule."""
    verdict = coalesce(
        status_exclusion_reason(),
        when(col("comm_code").isNull(), "no_community"),
        lit("kept"),
    )
    has_null_category = greatest(*(col(name).isNull() for name in CATEGORY_COLUMNS))
    quality_flags = {
        "never_closed": col("closed_date").isNull(),
        "closed_early": col("closed_date") < col("requested_date"),
        "missing_category": has_null_category,
    }
    keys = ["year", "verdict", "request_id"]
    flagged_df = requests_df.withColumns(
        {"year": year("requested_date"), "verdict": verdict, **quality_flags}
    )
    # Repartition first, because the distinct count holds all of a task's request IDs in memory.
    partitioned_df = repartition_by_keys(
        flagged_df.select(*keys, *quality_flags), keys, requests_df.count()
    )
    return partitioned_df.groupBy("year", "verdict").agg(
        count("*").alias("row_count"),
        (count("*") - count_distinct("request_id")).alias("repeated_rows"),
        *(count_if(name).alias(name) for name in quality_flags),
    )


def count_field_changes(updates_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Count the `requests` in the change feed per month and submitted field, and how many had that field `changed`.

    The closure models treat these fields as known at submission but train on their latest values, so a field
    that is often corrected later causes target leakage. Each request is assigned to the earliest month across its
    versions. Its row in `requests_df` also counts as a version, since the feed may be missing the earliest ones.
    """
    # Compare min and max hashes so that any number of versions can be partially aggregated before the shuffle.
    field_hashes = {
        name: xxhash64(col(name).isNull(), name) for name in SUBMITTED_FIELDS
    }
    versions_df = updates_df.drop("update_id").withColumn("in_feed", lit(True))
    versions_df = versions_df.unionByName(requests_df.withColumn("in_feed", lit(False)))
    change_flags_df = versions_df.groupBy("request_id").agg(
        bool_or("in_feed").alias("in_feed"),
        F.min(month_start("requested_date")).alias("month_start"),
        *(
            (F.min(field_hash) < F.max(field_hash)).alias(name)
            for name, field_hash in field_hashes.items()
        ),
    )
    return (
        change_flags_df.filter("in_feed")
        .unpivot("month_start", list(SUBMITTED_FIELDS), "field", "differs")
        .groupBy("month_start", "field")
        .agg(count("*").alias("requests"), count_if("differs").alias("changed"))
        .withColumn("changed_share", col("changed") / col("requests"))
    )


def find_weather_gaps(parsed_df: DataFrame) -> DataFrame:
    """Return the date ranges in the analysis window that no valid response covers, for each site with any response."""
    start_date, end_date = map(lit, ANALYSIS_WINDOW)
    day = col("weather_date")
    covered_df = (
        explode_daily_readings(parsed_df, [])
        .filter(day.between(start_date, end_date))
        .select("site_id", day)
    )
    # Add a sentinel date just outside each end of the window so that leading and trailing gaps need no special case.
    sentinel_dates = explode(array(date_sub(start_date, 1), date_add(end_date, 1)))
    dates_df = covered_df.union(parsed_df.select("site_id", sentinel_dates)).distinct()
    return (
        dates_df.withColumn(
            "first_day",
            date_add(lag_rows("weather_date", 1, "weather_date", ["site_id"]), 1),
        )
        .withColumns({"last_day": date_sub(day, 1), "days": datediff(day, "first_day")})
        .filter(col("days") > 0)
        .drop("weather_date")
    )
