"""Observed slow-closure rates for the test year."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, when

from curbcast.operators.selection import row_number_per_group
from curbcast.plans.closure.categories import (
    Vocabulary,
    compute_category_volumes,
    collapse_rare_categories,
    lookup_by_dimension,
)
from curbcast.session import in_parallel, materialize
from curbcast.settings import TEST_YEAR
from curbcast.sources.published import publish

# Minimum number of requests a category needs for its rate to be reported.
MIN_REQUESTS = {"service_name": 600, "agency_responsible": 1500, "source": 1}
TOP_N_SERVICES = 10


def slow_rates(
    extract_df: DataFrame, vocabulary: Vocabulary, test_year: int = TEST_YEAR
) -> DataFrame:
    """Compute slow-closure rates per service, agency and source, and rank the slowest and fastest reported services."""
    test_df = collapse_rare_categories(
        extract_df.filter(col("year") == test_year), vocabulary
    )
    rates_df = compute_category_volumes(test_df, list(MIN_REQUESTS)).withColumns(
        {
            "slow_rate": col("slow") / col("n"),
            "reported": col("n") >= lookup_by_dimension(MIN_REQUESTS),
        }
    )

    def rank_top_services(order_by: Column) -> Column:
        rank = row_number_per_group(["dimension", "reported"], order_by, "category")
        is_reported_service = (col("dimension") == "service_name") & col("reported")
        return when(is_reported_service & (rank <= TOP_N_SERVICES), rank)

    rank_columns = {
        "slowest_rank": rank_top_services(desc("slow_rate")),
        "fastest_rank": rank_top_services(asc("slow_rate")),
    }
    return rates_df.drop("year").withColumns(rank_columns)


def publish_slow_rates(
    extract_df: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Write one table of reported rows per dimension, highest rate first. Return all rows, reported or not."""
    rates_df = materialize(slow_rates(extract_df, vocabulary, test_year))

    def publish_dimension(dimension: str) -> None:
        reported_df = rates_df.filter((col("dimension") == dimension) & col("reported"))
        output_df = reported_df.select(
            col("category").alias(dimension), "n", "slow", "slow_rate"
        )
        publish(
            output_df.orderBy(desc("slow_rate"), dimension),
            f"{output_dir}/slow_rates_by_{dimension}",
        )

    in_parallel(
        extract_df.sparkSession,
        (partial(publish_dimension, dimension) for dimension in MIN_REQUESTS),
    )
    return rates_df
