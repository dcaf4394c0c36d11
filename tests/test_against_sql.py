"""Compare every batch job that can be expressed in SQL with its DuckDB reference query."""

import pytest

from curbcast.plans.breakdowns import duckdb_sql as breakdowns_sql
from curbcast.plans.breakdowns import queries as breakdowns
from curbcast.plans.closure import duckdb_sql as closure_sql
from curbcast.plans.closure import queries as closure
from curbcast.plans.communities import duckdb_sql as communities_sql
from curbcast.plans.communities import queries as communities
from curbcast.plans.ingest import duckdb_sql as ingest_sql
from curbcast.plans.ingest import queries as ingest
from curbcast.plans.monitoring import duckdb_sql as monitoring_sql
from curbcast.plans.monitoring import queries as monitoring
from curbcast.plans.report import duckdb_sql as report_sql
from curbcast.plans.report import queries as report
from curbcast.plans.snow import duckdb_sql as snow_sql
from curbcast.plans.snow import queries as snow
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    ingest.ingest_all_extracts: ingest_sql.EXTRACT_SIZES,
    ingest.snow_daily_extract: ingest_sql.SNOW_DAILY_COUNTS,
    ingest.closure_outcome_extract: ingest_sql.CLOSURE_GROUPS,
    ingest.community_year_extract: ingest_sql.COMMUNITY_COUNTS,
    ingest.weather_response_flatten: ingest_sql.SITE_WEATHER_DAYS,
    ingest.weather_coverage_gaps: ingest_sql.WEATHER_GAPS,
    ingest.request_pages_load: ingest_sql.PAGE_RECORDS,
    ingest.request_exclusion_audit: ingest_sql.EXCLUSION_AUDIT,
    ingest.submitted_field_changes: ingest_sql.FIELD_CHANGES,
    snow.snow_daily_features: snow_sql.DAILY_FEATURES,
    snow.monthly_requests_and_snowfall: snow_sql.MONTHLY_TOTALS,
    snow.snow_weather_correlations: snow_sql.WEATHER_CORRELATIONS,
    snow.snow_model_features: snow_sql.STANDARDISED_DAYS,
    snow.seasonal_baseline_forecast: snow_sql.SEASONAL_BASELINE,
    snow.high_demand_labels: snow_sql.DEMAND_LABELS,
    closure.closure_top_categories: closure_sql.TOP_CATEGORIES,
    closure.category_drift_by_year: closure_sql.CATEGORY_DRIFT,
    closure.closure_split_summary: closure_sql.SPLIT_SUMMARY,
    closure.closure_weighted_examples: closure_sql.WEIGHTED_EXAMPLES,
    closure.closure_feature_encoding: closure_sql.ENCODED_TOTALS,
    closure.slow_rate_tables: closure_sql.SLOW_RATES,
    communities.community_eligibility: communities_sql.COMMUNITY_VOLUMES,
    communities.community_request_mix: communities_sql.REQUEST_MIX,
    communities.community_feature_matrix: communities_sql.FEATURE_MATRIX,
    communities.community_window_features: communities_sql.WINDOW_FEATURES,
    communities.segment_share_lift: communities_sql.SHARE_LIFTS,
    communities.segment_profiles: communities_sql.SEGMENT_DESCRIPTIONS,
    communities.segment_silhouette: communities_sql.SILHOUETTES,
    communities.segment_agreement_index: communities_sql.PAIR_AGREEMENT,
    monitoring.regression_metrics: monitoring_sql.FORECAST_ERRORS,
    monitoring.forecast_rank_correlation: monitoring_sql.FORECAST_CORRELATIONS,
    monitoring.classification_metrics: monitoring_sql.METRICS_AT_DEFAULT_THRESHOLD,
    monitoring.weighted_roc_auc: monitoring_sql.ROC_AUC_SCORES,
    monitoring.roc_auc_confidence: monitoring_sql.ROC_AUC_INTERVALS,
    monitoring.weighted_average_precision: monitoring_sql.AVERAGE_PRECISIONS,
    monitoring.precision_recall_curve: monitoring_sql.CURVE_POINTS,
    monitoring.threshold_sweep: monitoring_sql.THRESHOLD_CANDIDATES,
    monitoring.holdout_evaluation: monitoring_sql.HOLDOUT_RESULTS,
    monitoring.score_distribution_drift: monitoring_sql.SCORE_DRIFT,
    monitoring.model_metrics_table: monitoring_sql.ALL_METRICS,
    monitoring.best_model_per_question: monitoring_sql.BEST_MODELS,
    breakdowns.site_daily_features: breakdowns_sql.SITE_FEATURES,
    breakdowns.site_weather_correlations: breakdowns_sql.SITE_CORRELATIONS,
    breakdowns.site_snowstorm_response: breakdowns_sql.SNOWSTORMS,
    breakdowns.community_baseline_errors: breakdowns_sql.BASELINE_ERRORS,
    breakdowns.service_high_demand_days: breakdowns_sql.HIGH_DEMAND_SERVICE_DAYS,
    breakdowns.service_weather_sensitivity: breakdowns_sql.WEATHER_SENSITIVITY,
    breakdowns.service_snowfall_lags: breakdowns_sql.SNOWFALL_LAG_CORRELATIONS,
    breakdowns.service_monthly_slow_rates: breakdowns_sql.MONTHLY_SLOW_RATES,
    breakdowns.community_excess_slow_rates: breakdowns_sql.EXCESS_SLOW_RATES,
    breakdowns.slow_rate_by_demand_level: breakdowns_sql.SLOW_RATES_BY_DEMAND,
    breakdowns.agency_daily_backlog: breakdowns_sql.DAILY_BACKLOG,
    breakdowns.closure_survival_curves: breakdowns_sql.SURVIVAL_CURVES,
    report.dataset_totals: report_sql.DATA_TOTALS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_sql(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), run_sql(REFERENCE_SQL[job], sample_dir))
