"""Approximate distinct community counts per service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count

from curbcast.plans.ingest.extracts import filter_community_requests

RELATIVE_ERROR = 0.02


def estimate_service_reach(requests_df: DataFrame) -> DataFrame:
    """Count requests and distinct communities (HyperLogLog) per service and year. A null year marks the rollup row."""
    filtered_df = filter_community_requests(requests_df).filter(
        col("service_name").isNotNull()
    )
    return filtered_df.groupingSets(
        [["service_name", "year"], ["service_name"]], "service_name", "year"
    ).agg(
        count("*").alias("requests"),
        approx_count_distinct("comm_code", RELATIVE_ERROR).alias("communities_reached"),
    )
