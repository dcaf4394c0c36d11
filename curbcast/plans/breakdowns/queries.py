"""Breakdown jobs over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from curbcast.plans.breakdowns.backlog import daily_backlog, survival_curves
from curbcast.plans.breakdowns.closing import (
    compute_closure_time_quantiles,
    excess_slow_rates,
    monthly_slow_rates,
    compute_slow_rates_by_demand,
)
from curbcast.plans.breakdowns.demand import (
    compute_baseline_errors,
    find_high_demand_service_days,
    compute_snowfall_lag_correlations,
    compute_weather_sensitivity,
)
from curbcast.plans.breakdowns.reach import estimate_service_reach
from curbcast.plans.breakdowns.sites import (
    map_counts_to_sites,
    run_site_backtest,
    compute_site_correlations,
    build_site_features,
    evaluate_site_poisson_models,
)
from curbcast.plans.breakdowns.storms import summarize_snowstorms
from curbcast.plans.ingest.extracts import (
    build_closure_outcomes,
    count_daily_snow_requests,
)
from curbcast.plans.ingest.weather import parse_responses, get_latest_site_weather
from curbcast.plans.snow.queries import high_demand_labels
from curbcast.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_requests")


def _load_community_snow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_daily_snow_requests(
        _requests(spark, data_dir),
        read_table(spark, data_dir, "snow_services"),
        "comm_code",
    )


def _load_site_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_site_weather(
        parse_responses(read_table(spark, data_dir, "weather_responses"))
    )


def _load_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_counts_to_sites(
        _load_community_snow_counts(spark, data_dir),
        read_table(spark, data_dir, "communities"),
    )


def site_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each weather site's daily features from raw API responses and its communities' snow requests."""
    return build_site_features(
        _load_site_weather(spark, data_dir), _load_site_counts(spark, data_dir)
    )


def site_weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation between each weather feature and snow request counts, per site."""
    return compute_site_correlations(site_daily_features(spark, data_dir))


def site_poisson_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and tune a separate Poisson model of daily snow requests for every site."""
    return evaluate_site_poisson_models(site_daily_features(spark, data_dir))


def site_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each site's Poisson model on every year since 2021 to check whether one test year is representative."""
    return run_site_backtest(site_daily_features(spark, data_dir))


def site_snowstorm_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every site's snowstorms with their snowfall and the snow requests during and after them."""
    return summarize_snowstorms(
        _load_site_weather(spark, data_dir), _load_site_counts(spark, data_dir)
    )


def community_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each community's daily snow requests from its monthly training means and compute the test errors."""
    return compute_baseline_errors(_load_community_snow_counts(spark, data_dir))


def service_high_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the post-training days on which a service's request count reaches its own 95th percentile."""
    return find_high_demand_service_days(_requests(spark, data_dir))


def service_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between each service's daily request count and four weather measures."""
    return compute_weather_sensitivity(
        _requests(spark, data_dir), read_table(spark, data_dir, "weather_daily")
    )


def service_snowfall_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each service's demand with snowfall at lags of 0 to 7 days and flag the strongest lag."""
    return compute_snowfall_lag_correlations(
        _requests(spark, data_dir), read_table(spark, data_dir, "weather_daily")
    )


def service_monthly_slow_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track every service's monthly volume and slow-closure rate, with a trailing three-month rate."""
    return monthly_slow_rates(build_closure_outcomes(_requests(spark, data_dir)))


def community_excess_slow_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each community's slow-closure rate with the expected rate for its service mix."""
    return excess_slow_rates(build_closure_outcomes(_requests(spark, data_dir)))


def slow_rate_by_demand_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agency's slow-closure rate for requests submitted on high snow-demand days and on other days."""
    outcomes_df = build_closure_outcomes(_requests(spark, data_dir))
    labels_df = high_demand_labels(spark, data_dir)
    return compute_slow_rates_by_demand(
        outcomes_df, labels_df, read_table(spark, data_dir, "snow_services")
    )


def agency_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's daily opened and closed request counts and its running backlog."""
    return daily_backlog(_requests(spark, data_dir))


def closure_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's share of requests still open after N days, treating unclosed ones as right-censored."""
    return survival_curves(_requests(spark, data_dir))


def approx_closure_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and 95th-percentile closure times per service and year, as context for the seven-day limit."""
    return compute_closure_time_quantiles(
        build_closure_outcomes(_requests(spark, data_dir))
    )


def approx_service_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct community count per service to distinguish city-wide services from local ones."""
    return estimate_service_reach(_requests(spark, data_dir))
