"""Run all four studies using only the published extracts as input."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curbcast.plans.closure.study import ClosureStudy, run_closure_study
from curbcast.plans.communities.study import ClusterStudy, run_cluster_study
from curbcast.plans.ingest.extracts import (
    CENTRE_WEATHER,
    CLOSURE,
    COMMUNITY_BY_DIMENSION,
    SNOW_DAILY,
    read_community_counts,
)
from curbcast.plans.report.document import publish_results
from curbcast.plans.report.scoreboard import (
    COUNT,
    HIGH_DEMAND,
    SLOW_CLOSURE,
    select_best_models,
    publish_metrics,
    union_metrics,
    with_headline_flag,
)
from curbcast.plans.report.totals import data_totals
from curbcast.plans.snow.daily import build_city_daily_features, compute_monthly_totals
from curbcast.plans.snow.studies import (
    AlarmStudy,
    CountStudy,
    run_alarm_study,
    run_count_study,
)
from curbcast.plans.snow.tables import publish_monthly_totals
from curbcast.session import in_parallel, materialize
from curbcast.settings import SEED, TEST_YEAR

HYPERPARAMETER_COLUMNS = ("alpha", "c_value", "max_depth", "min_samples_leaf")
TOP_N_FEATURES = 10


class AnalysisResult(NamedTuple):
    """The metrics table and the single-row results document, both read back from the published output."""

    metrics: DataFrame
    document: DataFrame


def run_analysis(
    spark: SparkSession,
    extract_dir: str,
    output_dir: str,
    seed: int = SEED,
    test_year: int = TEST_YEAR,
    lags_cross_gaps: bool = True,
) -> AnalysisResult:
    """Run the studies in parallel and publish all tables, overwriting the output of any previous run.

    Models are evaluated on `test_year`, tuned on the preceding year and trained on all earlier years.
    A missing or corrupt extract fails the run before anything is written. The results document is written last.
    """
    snow_counts, weather, closure_groups, service_counts = (
        extract.read(spark, extract_dir)
        for extract in (
            SNOW_DAILY,
            CENTRE_WEATHER,
            CLOSURE,
            COMMUNITY_BY_DIMENSION["service_name"],
        )
    )
    community_counts = read_community_counts(spark, extract_dir)
    daily_features = materialize(
        build_city_daily_features(weather, snow_counts, lags_cross_gaps)
    )
    count_study, alarm_study, closure_study, cluster_study, totals, _ = in_parallel(
        spark,
        [
            lambda: run_count_study(daily_features, output_dir, seed, test_year),
            lambda: run_alarm_study(daily_features, output_dir, seed, test_year),
            lambda: run_closure_study(closure_groups, output_dir, seed, test_year),
            lambda: run_cluster_study(community_counts, output_dir, seed),
            lambda: materialize(
                data_totals(snow_counts, weather, closure_groups, service_counts)
            ),
            lambda: publish_monthly_totals(
                compute_monthly_totals(daily_features), output_dir
            ),
        ],
    )
    metrics_by_question = {
        COUNT: count_study.metrics,
        HIGH_DEMAND: alarm_study.metrics,
        SLOW_CLOSURE: closure_study.metrics,
    }
    metric_dfs = (
        df.withColumn("question", lit(question))
        for question, df in metrics_by_question.items()
    )
    metrics = publish_metrics(
        with_headline_flag(union_metrics(metric_dfs, HYPERPARAMETER_COLUMNS)),
        output_dir,
    )
    sections = {
        "data_totals": (totals, []),
        "headline_models": (select_best_models(metrics), []),
        **_build_study_sections(count_study, alarm_study, closure_study, cluster_study),
    }
    return AnalysisResult(metrics, publish_results(spark, sections, output_dir))


def _build_study_sections(
    count_study: CountStudy,
    alarm_study: AlarmStudy,
    closure_study: ClosureStudy,
    cluster_study: ClusterStudy,
) -> dict:
    def select_top_features(features: DataFrame, *sort_keys) -> tuple:
        return features.orderBy(*sort_keys).limit(TOP_N_FEATURES), sort_keys

    slow_rates = closure_study.slow_rates
    return {
        "count_models": (count_study.metrics, []),
        "count_leading_features": select_top_features(
            count_study.importances, -col("importance_mae"), "feature"
        ),
        "weather_correlations": select_top_features(
            count_study.correlations, "strength_rank"
        ),
        "high_demand_models": (alarm_study.metrics, []),
        "high_demand_leading_features": select_top_features(
            alarm_study.importances, "importance_rank"
        ),
        "slow_closure_models": (closure_study.metrics, []),
        "slowest_services": (
            slow_rates.dropna(subset="slowest_rank"),
            ["slowest_rank"],
        ),
        "fastest_services": (
            slow_rates.dropna(subset="fastest_rank"),
            ["fastest_rank"],
        ),
        "source_slow_rates": (
            slow_rates.filter(col("dimension") == "source"),
            [-col("slow_rate")],
        ),
        "clustering": (cluster_study.summary, []),
        "cluster_profiles": (cluster_study.clusters, []),
    }
