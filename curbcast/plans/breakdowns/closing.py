"""Request closure metrics by service, community and demand level, computed from `build_closure_outcomes` output."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from curbcast.functions.dates import day_of, interval_to_hours, month_start
from curbcast.functions.requests import or_missing
from curbcast.operators.lookup import lookup_join
from curbcast.operators.series import fill_missing_months
from curbcast.session import materialize
from curbcast.settings import CLOSURE_WINDOW, LAST_TRAINING_YEAR, TEST_YEAR

TRAILING_MONTHS = 3
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
QUANTILE_ACCURACY = 1000


def _outcome_aggregates() -> list[Column]:
    return [F.sum("n").alias("n"), F.sum(col("n") - col("quick")).alias("slow")]


def monthly_slow_rates(outcomes: DataFrame) -> DataFrame:
    """Compute monthly and trailing volume and slow-closure rate per service, for every month of the closure window."""
    monthly_groups = outcomes.groupBy(
        or_missing("service_name"), month_start("requested_date").alias("month_start")
    )
    filled_df = fill_missing_months(
        monthly_groups.agg(*_outcome_aggregates()),
        ["service_name"],
        *map(lit, CLOSURE_WINDOW)
    )
    trailing_window = (
        Window.partitionBy("service_name")
        .orderBy("month_start")
        .rowsBetween(1 - TRAILING_MONTHS, 0)
    )
    return filled_df.withColumns(
        {
            "slow_rate": try_divide("slow", "n"),
            "trailing_n": F.sum("n").over(trailing_window),
            "trailing_slow": F.sum("slow").over(trailing_window),
        }
    ).withColumn("trailing_slow_rate", try_divide("trailing_slow", "trailing_n"))


def excess_slow_rates(outcomes: DataFrame) -> DataFrame:
    """Compare each community's test-year slow-closure rate with the rate expected from per-service training rates."""
    is_training = col("year") <= LAST_TRAINING_YEAR
    # Aggregate both periods in a single scan by grouping training rows under a null community.
    counts_df = materialize(
        outcomes.filter(
            is_training | ((col("year") == TEST_YEAR) & col("comm_code").isNotNull())
        )
        .groupBy(
            when(~is_training, col("comm_code")).alias("comm_code"),
            or_missing("service_name"),
        )
        .agg(*_outcome_aggregates())
    )
    train_df = counts_df.filter(col("comm_code").isNull())
    test_df = counts_df.filter(col("comm_code").isNotNull())
    overall_rate = train_df.agg(F.sum("slow") / F.sum("n")).first()[0]
    baselines = train_df.select(
        "service_name", (col("slow") / col("n")).alias("baseline")
    )
    expected_slow = col("n") * coalesce("baseline", lit(overall_rate))
    return (
        lookup_join(test_df, baselines, ["service_name"], "left")
        .groupBy("comm_code")
        .agg(
            F.sum("n").alias("n"),
            F.sum("slow").alias("slow"),
            (F.sum("slow") / F.sum("n")).alias("slow_rate"),
            (F.sum(expected_slow) / F.sum("n")).alias("expected_rate"),
        )
        .withColumn("excess_rate", col("slow_rate") - col("expected_rate"))
    )


def compute_slow_rates_by_demand(
    outcomes: DataFrame, labels: DataFrame, snow_services: DataFrame
) -> DataFrame:
    """Compute each agency's slow-closure rate on normal and high-demand days, split by snow and non-snow services."""
    snow_lookup = snow_services.select("service_name", lit(True).alias("listed"))
    daily_counts = (
        lookup_join(outcomes, snow_lookup, ["service_name"], "left")
        .groupBy(
            or_missing("agency_responsible"),
            col("listed").isNotNull().alias("snow_service"),
            day_of("requested_date").alias("weather_date"),
        )
        .agg(*_outcome_aggregates())
    )
    return (
        daily_counts.join(labels, "weather_date")
        .groupBy("agency_responsible", "snow_service", "high_demand")
        .agg(
            count("*").alias("days"), F.sum("n").alias("n"), F.sum("slow").alias("slow")
        )
        .withColumn("slow_rate", col("slow") / col("n"))
    )


def compute_closure_time_quantiles(outcomes: DataFrame) -> DataFrame:
    """Compute the approximate median and 95th percentile of hours to close, per service and year."""
    quantiles = percentile_approx(
        col("closed_date") - col("requested_date"), [0.5, 0.95], QUANTILE_ACCURACY
    )
    median = interval_to_hours(quantiles[0])
    p95 = interval_to_hours(quantiles[1])
    return (
        outcomes.filter(col("closed_date") >= col("requested_date"))
        .groupBy(or_missing("service_name"), "year")
        .agg(
            count("*").alias("closed_requests"),
            median.alias("median_hours"),
            p95.alias("p95_hours"),
        )
    )
