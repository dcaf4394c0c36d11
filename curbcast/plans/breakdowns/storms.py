"""Snowstorm detection and the associated request counts per weather site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by

from curbcast.operators.series import leading_sum, consecutive_days_group_id
from curbcast.plans.snow.daily import with_request_counts

# A storm is a run of consecutive days that each have at least this many centimetres of snow.
STORM_SNOWFALL_THRESHOLD = 1.0
POST_STORM_DAYS = 3


def summarize_snowstorms(
    site_weather_df: DataFrame, site_counts_df: DataFrame
) -> DataFrame:
    """Return each site's storms with their date range, total snowfall and snow request counts during and after.

    Requests are counted only on days with weather data for the site. The post-storm window may overlap the next storm.
    """
    site_keys, date_col = ["site_id"], "weather_date"
    return (
        with_request_counts(
            site_weather_df.select(*site_keys, date_col, "snowfall_sum"),
            site_counts_df,
            site_keys,
        )
        .withColumn(
            "afterwards",
            leading_sum("request_count", POST_STORM_DAYS, date_col, site_keys),
        )
        .filter(col("snowfall_sum") >= STORM_SNOWFALL_THRESHOLD)
        .withColumn("storm", consecutive_days_group_id(date_col, site_keys))
        .groupBy(*site_keys, "storm")
        .agg(
            F.min(date_col).alias("first_day"),
            F.max(date_col).alias("last_day"),
            F.sum("snowfall_sum").alias("snowfall"),
            F.sum("request_count").alias("requests_during"),
            coalesce(max_by("afterwards", date_col), lit(0)).alias("requests_after"),
        )
        .drop("storm")
    )
