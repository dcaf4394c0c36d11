"""End-to-end pipeline from raw service requests and weather API responses to published results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from curbcast.functions.dates import SPLITS, split_name_for_year
from curbcast.plans.ingest.extracts import (
    CENTRE_WEATHER,
    CLOSURE,
    SITE_WEATHER,
    SNOW_DAILY,
)
from curbcast.plans.ingest.run import INGEST_EXTRACTS, publish_extracts
from curbcast.plans.report.analysis import run_analysis
from curbcast.plans.report.scoreboard import MODEL_KEY, SLOW_CLOSURE
from curbcast.plans.snow.daily import build_city_daily_features
from curbcast.plans.snow.days import filter_season_days
from curbcast.settings import SEED, TEST_YEAR
from curbcast.sources.published import EmptyResultError


def run_from_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    site_id: int | None = None,
    seed: int = SEED,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Rebuild the extracts and run all studies, using one site's weather as a proxy for the city's.

    `site_id` defaults to the lowest ID with a valid response. The site's dates can have gaps, so lags are based on
    calendar days. Returns the published metrics with the run parameters and the size of each split. An empty
    extract or split fails the run before any result is overwritten.
    """
    extract_dir = f"{output_dir}/extracts"
    publish_extracts(spark, data_dir, extract_dir, INGEST_EXTRACTS, keep_finished=False)
    site_weather = SITE_WEATHER.read(spark, extract_dir).withColumnRenamed(
        "weather_date", "time"
    )
    if site_id is None:
        site_id = site_weather.agg(F.min("site_id")).first()[0]
    CENTRE_WEATHER.renew(site_weather.filter(col("site_id") == site_id), extract_dir)

    weather, snow_counts, closure_groups = (
        extract.read(spark, extract_dir)
        for extract in (CENTRE_WEATHER, SNOW_DAILY, CLOSURE)
    )
    season_days = filter_season_days(
        build_city_daily_features(weather, snow_counts, lags_cross_gaps=False),
        test_year,
    )
    day_counts = _get_split_sizes(
        season_days.groupBy("split_name").count(), "snow-season days"
    )
    request_counts = _get_split_sizes(
        closure_groups.groupBy(split_name_for_year("year", test_year)).sum("n"),
        "requests",
    )

    metrics = run_analysis(
        spark, extract_dir, output_dir, seed, test_year, lags_cross_gaps=False
    ).metrics
    is_closure_model = col("question") == SLOW_CLOSURE
    split_sizes = {
        split: when(is_closure_model, request_counts[split]).otherwise(
            day_counts[split]
        )
        for split in SPLITS
    }
    return metrics.select(
        *MODEL_KEY,
        lit(site_id).cast("bigint").alias("site_id"),
        lit(seed).cast("bigint").alias("seed"),
        lit(test_year).alias("test_year"),
        *(
            size.cast("bigint").alias(f"{split}_cases")
            for split, size in split_sizes.items()
        ),
        *metrics.drop(*MODEL_KEY).columns,
    )


def _get_split_sizes(split_counts: DataFrame, unit_name: str) -> dict[str, int]:
    sizes = dict(split_counts.collect())
    if empty_splits := [split for split in SPLITS if split not in sizes]:
        raise EmptyResultError(
            f"There are no {unit_name} for these splits: {', '.join(empty_splits)}"
        )
    return sizes
