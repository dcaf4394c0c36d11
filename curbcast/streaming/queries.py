"""Entry points that run the streaming jobs on the input tables.

Each call processes all available files and returns the job's output table. Calling it again with the same
`output_dir` resumes from the checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from curbcast.plans.closure.examples import RequestKinds
from curbcast.plans.closure.logistic import RiskModel
from curbcast.plans.ingest.extracts import aggregate_closure_groups
from curbcast.plans.snow.queries import high_demand_labels
from curbcast.session import new_scratch_path
from curbcast.sources.published import PublishedTable
from curbcast.sources.tables import read_table, stream_table
from curbcast.streaming.monitor import ModelMonitor
from curbcast.streaming.open_requests import OverdueRequests, RiskScoring
from curbcast.streaming.outcomes import ClosureRates
from curbcast.streaming.requests import DemandAlerts, RequestLanding, SnowCounts
from curbcast.streaming.snowfall import SiteSnowfall


def stream_request_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the request stream exactly once, routing excluded requests to a separate partition."""
    job = RequestLanding(spark, output_dir or new_scratch_path(spark))
    return job.catch_up(stream_table(spark, data_dir, "service_requests"))


def stream_snow_daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily counts of snow and ice requests per service."""
    job = SnowCounts(
        spark,
        output_dir or new_scratch_path(spark),
        read_table(spark, data_dir, "snow_services"),
    )
    return job.catch_up(stream_table(spark, data_dir, "service_requests"))


def stream_high_demand_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each snow-season day whose request count reaches the threshold from the training years.

    The threshold is computed and persisted on the first call, so it stays the same across restarts.
    """
    output_dir = output_dir or new_scratch_path(spark)
    threshold_table = PublishedTable(
        spark, f"{output_dir}/threshold", "demand_threshold bigint", "json"
    )
    if not threshold_table.is_finished():
        threshold_table.replace(
            high_demand_labels(spark, data_dir).select("demand_threshold").distinct()
        )
    threshold = next(
        (row.demand_threshold for row in threshold_table.read().take(1)), None
    )
    job = DemandAlerts(
        spark, output_dir, read_table(spark, data_dir, "snow_services"), threshold
    )
    return job.catch_up(stream_table(spark, data_dir, "service_requests"))


def stream_closure_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the monthly slow-closure rates per agency, retracting previous counts when a request changes."""
    job = ClosureRates(spark, output_dir or new_scratch_path(spark))
    return job.catch_up(stream_table(spark, data_dir, "request_updates"))


def stream_overdue_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the list of requests that are still open more than seven days after submission."""
    job = OverdueRequests(spark, output_dir or new_scratch_path(spark))
    return job.catch_up(stream_table(spark, data_dir, "request_updates"))


def stream_closure_risk_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming open requests for slow-closure risk. The model is trained and saved on the first call only."""
    output_dir = output_dir or new_scratch_path(spark)
    job = RiskScoring(spark, output_dir, f"{output_dir}/model")
    if not RiskModel.stored_at(spark, job.model_path).exists():
        model = RiskModel.fit(
            RequestKinds.of(
                aggregate_closure_groups(
                    read_table(spark, data_dir, "service_requests")
                )
            )
        )
        if model is None:
            return job.result()
        model.save(spark, job.model_path)
    return job.catch_up(stream_table(spark, data_dir, "request_updates"))


def stream_site_snowfall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each site's daily and rolling three-day snowfall from new and revised weather responses."""
    job = SiteSnowfall(spark, output_dir or new_scratch_path(spark))
    return job.catch_up(stream_table(spark, data_dir, "weather_responses"))


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each classifier's monthly confusion counts, F1 and Brier score."""
    job = ModelMonitor(spark, output_dir or new_scratch_path(spark))
    return job.catch_up(stream_table(spark, data_dir, "risk_scores"))
