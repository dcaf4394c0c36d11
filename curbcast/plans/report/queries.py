"""Reporting jobs over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from curbcast.plans.ingest.extracts import (
    aggregate_closure_groups,
    count_community_requests,
    count_daily_snow_requests,
)
from curbcast.plans.ingest.run import STUDY_EXTRACTS, publish_extracts
from curbcast.plans.report.analysis import AnalysisResult, run_analysis
from curbcast.plans.report.document import flatten_document
from curbcast.plans.report.from_raw import run_from_raw
from curbcast.plans.report.totals import data_totals
from curbcast.session import new_scratch_path
from curbcast.settings import TEST_YEAR
from curbcast.sources.tables import read_table

REPLICATION_SEED = 7


def _extract_and_analyse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> AnalysisResult:
    output_dir = output_dir or new_scratch_path(spark)
    publish_extracts(
        spark, data_dir, f"{output_dir}/extracts", STUDY_EXTRACTS, keep_finished=False
    )
    return run_analysis(spark, f"{output_dir}/extracts", output_dir)


def full_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the extracts, run all four studies on them, and return the published metrics of the nine models."""
    return _extract_and_analyse(spark, data_dir, output_dir).metrics


def results_document(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the analysis and return the published results document, flattened to one row per value."""
    return flatten_document(_extract_and_analyse(spark, data_dir, output_dir).document)


def raw_to_results_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replicate the analysis from raw data with a different weather site and seed, testing on the previous year."""
    output_dir = output_dir or new_scratch_path(spark)
    return run_from_raw(
        spark, data_dir, output_dir, seed=REPLICATION_SEED, test_year=TEST_YEAR - 1
    )


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request and row counts used to reconcile a run with its inputs."""
    requests = read_table(spark, data_dir, "service_requests")
    return data_totals(
        count_daily_snow_requests(
            requests, read_table(spark, data_dir, "snow_services")
        ),
        read_table(spark, data_dir, "weather_daily"),
        aggregate_closure_groups(requests),
        count_community_requests(requests, "service_name"),
    )
