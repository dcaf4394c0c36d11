"""Request and row counts for reconciling a run with its inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from curbcast.operators.selection import combine_on_keys
from curbcast.plans.communities.features import compute_community_volumes
from curbcast.plans.snow.daily import build_city_daily_features


def data_totals(
    snow_counts: DataFrame,
    weather_daily: DataFrame,
    closure_groups: DataFrame,
    service_counts: DataFrame,
) -> DataFrame:
    """Return a single row of totals over the extracts, with 0 for empty inputs.

    `service_counts` is the community extract grouped by service.
    """
    days_with_weather = weather_daily.select(col("time").alias("request_day"))
    community_volumes = compute_community_volumes(
        service_counts, sums=[count("*").alias("grouped_rows")]
    )
    totals = combine_on_keys(
        [
            snow_counts.join(days_with_weather, "request_day").agg(
                F.sum("request_count").alias("snow_requests")
            ),
            build_city_daily_features(weather_daily, snow_counts).agg(
                count("*").alias("daily_rows")
            ),
            closure_groups.agg(
                F.sum("n").alias("closure_requests"),
                count("*").alias("closure_grouped_rows"),
            ),
            community_volumes.agg(
                F.sum("grouped_rows").alias("community_service_grouped_rows"),
                count_if("eligible").alias("eligible_communities"),
            ),
        ]
    )
    return totals.fillna(0)
