import json
from datetime import date, timedelta

import numpy as np
import pytest

from curbcast.plans.breakdowns import duckdb_sql, queries
from curbcast.plans.snow.daily import MODEL_FEATURES
from curbcast.sources.tables import MEASURE_COLUMNS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    make_request,
    run_sql,
    to_pandas,
    write_table,
)


@pytest.fixture(scope="module")
def site_seasons(data_dir):
    return (
        to_pandas(run_sql(duckdb_sql.SITE_FEATURES, data_dir))
        .query("snow_season")
        .groupby("site_id")
    )


def compute_reference_poisson_errors(
    daily_df, test_year: int, alpha: float
) -> tuple[int, float, float]:
    """Fit a reference Poisson model and return the number of training days, validation MAE and test MAE."""
    raw_features = daily_df[list(MODEL_FEATURES)]
    is_train = daily_df.year < test_year - 1
    features = (raw_features - raw_features[is_train].mean()) / raw_features[
        is_train
    ].std(ddof=0).replace(0, 1)
    intercept, coefficients = brute_force.ridge_fit(
        features[is_train],
        daily_df.request_count[is_train],
        np.ones(is_train.sum()),
        alpha * is_train.sum(),
        poisson=True,
    )
    mae_by_year = (
        np.abs(np.exp(intercept + features @ coefficients) - daily_df.request_count)
        .groupby(daily_df.year)
        .mean()
    )
    return is_train.sum(), *mae_by_year.reindex([test_year - 1, test_year])


def test_site_poisson_models(spark, data_dir, site_seasons):
    fits = to_pandas(queries.site_poisson_models(spark, data_dir))
    for site_id, daily_df in site_seasons:
        site_fits = fits[fits.site_id == site_id]
        assert site_fits.index[site_fits.chosen].tolist() == [
            site_fits.validation_mae.idxmin()
        ]
        for fit in site_fits.itertuples():
            expected = compute_reference_poisson_errors(daily_df, 2025, fit.alpha)
            assert (fit.train_days, fit.validation_mae, fit.test_mae) == pytest.approx(
                expected
            )


def test_backtest_fits_and_tunes_on_data_before_each_test_year(
    spark, data_dir, site_seasons
):
    fits = to_pandas(queries.site_rolling_backtest(spark, data_dir))
    assert set(fits.test_year) == {2021, 2022, 2023, 2024, 2025}
    assert not fits.duplicated(["site_id", "test_year"]).any()
    for fit in fits.itertuples():
        daily_df = site_seasons.get_group(fit.site_id)
        trials = [
            (alpha, *compute_reference_poisson_errors(daily_df, fit.test_year, alpha))
            for alpha in (0.001, 0.01, 0.1, 1)
        ]
        best_trial = min(trials, key=lambda trial: trial[2])
        assert (
            fit.alpha,
            fit.train_days,
            fit.validation_mae,
            fit.test_mae,
        ) == pytest.approx(best_trial, nan_ok=True)


@pytest.fixture
def two_sites(tmp_path):
    """January data for two sites, with every weather measure set to the day of the month. Site 1 is missing the 5th."""

    def make_response(site_id, days):
        body = json.dumps(
            {
                "daily": {
                    "time": [f"2020-01-{day:02d}" for day in days],
                    **dict.fromkeys(MEASURE_COLUMNS, days),
                }
            }
        )
        return {
            "response_id": site_id,
            "site_id": site_id,
            "fetched_at": at("2026-01-01"),
            "body": body,
        }

    write_table(
        tmp_path,
        "weather_responses",
        [
            make_response(1, [1, 2, 3, 4, 6, 7, 8, 9]),
            make_response(2, [10, 11, 12, 13]),
        ],
    )
    write_table(
        tmp_path,
        "communities",
        [{"comm_code": "01", "site_id": 1}, {"comm_code": "02"}],
    )
    write_table(tmp_path, "snow_services", [{"service_name": "Ploughing"}])
    rows = [
        make_request(i, "2020-01-09", comm_code=code)
        for i, code in enumerate(["01", "01", "1", "02", None])
    ]
    return write_table(
        tmp_path,
        "service_requests",
        [*rows, make_request(7, "2020-01-05"), make_request(8, "2020-01-07")],
    )


def test_lag_features_do_not_span_date_gaps_or_sites(spark, two_sites):
    features_df = queries.site_daily_features(spark, two_sites)
    actual = features_df.select(
        "site_id", "day_of_year", "request_count", "snowfall_sum_lag3", "snowfall_3day"
    )
    assert sorted(actual.collect()) == [
        (1, 4, 0, 1.0, 9.0),
        (1, 9, 2, 6.0, 24.0),
        (2, 13, 0, 10.0, 36.0),
    ]


def test_missing_weather_day_ends_snowstorm(spark, two_sites):
    assert sorted(queries.site_snowstorm_response(spark, two_sites).collect()) == [
        (1, date(2020, 1, 1), date(2020, 1, 4), 10.0, 0, 1),
        (1, date(2020, 1, 6), date(2020, 1, 9), 30.0, 3, 0),
        (2, date(2020, 1, 10), date(2020, 1, 13), 46.0, 0, 0),
    ]


@pytest.fixture
def lifetimes(tmp_path):
    rows = [
        make_request(1, "2024-01-01", "2023-12-01"),
        make_request(2, "2024-01-01", "2024-01-03T23:00"),
        make_request(3, "2024-01-01", "2024-01-06"),
        make_request(4, "2024-01-03"),
        make_request(5, "2024-01-03", status_description="Duplicate (Open)"),
    ]
    return write_table(
        tmp_path,
        "service_requests",
        [{**row, "agency_responsible": None} for row in rows],
    )


def test_backlog_is_cumulative_opened_minus_closed(spark, lifetimes):
    assert sorted(queries.agency_daily_backlog(spark, lifetimes).collect()) == [
        ("MISSING", date(2024, 1, 1), 3, 1, 2),
        ("MISSING", date(2024, 1, 3), 1, 1, 2),
        ("MISSING", date(2024, 1, 6), 0, 1, 1),
    ]


def test_survival_curve_censors_open_requests_at_their_age(spark, lifetimes):
    curve_df = queries.closure_survival_curves(spark, lifetimes).drop("service_name")
    assert sorted(curve_df.collect()) == [
        (0, 4, 1, 0.75),
        (2, 3, 1, pytest.approx(0.5)),
        (5, 1, 1, 0.0),
    ]


def test_weather_sensitivity_with_missing_and_constant_measures(spark, tmp_path):
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(6)]
    snowfall = [0.0, 0.0, 2.0, float("nan"), None, 5.0]
    weather = [
        {"time": day, "snowfall_sum": value, "rain_sum": 1.0}
        for day, value in zip(days, snowfall, strict=True)
    ]
    counts_by_service = {
        "varied": [0, 1, 1, 4, 0, 3],
        "steady": [2] * 6,
        "on_unknown_days": [0, 0, 0, 1, 1, 0],
        None: [1] * 6,
    }
    rows = [
        make_request(0, str(day), service_name=service_name)
        for service_name, daily_counts in counts_by_service.items()
        for day, count in zip(days, daily_counts, strict=True)
        for _ in range(count)
    ]
    write_table(tmp_path, "weather_daily", weather)
    data_dir = write_table(
        tmp_path,
        "service_requests",
        [*rows, make_request(1, "2019-01-01", service_name="no_weather")],
    )
    actual = queries.service_weather_sensitivity(spark, data_dir).toArrow()
    assert (actual.num_rows, actual["spearman_rho"].null_count) == (12, 11)
    assert_same_rows(actual, run_sql(duckdb_sql.WEATHER_SENSITIVITY, data_dir))
    lags_df = queries.service_snowfall_lags(spark, data_dir)
    assert_same_rows(lags_df, run_sql(duckdb_sql.SNOWFALL_LAG_CORRELATIONS, data_dir))


def test_excess_rates_without_training_years(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "service_requests", [make_request(1, "2025-01-01")]
    )
    assert queries.community_excess_slow_rates(spark, data_dir).collect() == [
        ("01", 1, 1, 1.0, None, None)
    ]


def test_approx_closure_time_quantiles_are_within_rank_tolerance(spark, data_dir):
    durations = (
        to_pandas(run_sql(duckdb_sql.HOURS_TO_CLOSE, data_dir))
        .groupby(["service_name", "year"])
        .hours
    )
    estimates = queries.approx_closure_time_quantiles(spark, data_dir).collect()
    assert len(estimates) == durations.ngroups
    for row in estimates:
        hours = durations.get_group((row.service_name, row.year)).to_numpy()
        tolerance = 0.01 + 1 / len(hours)
        assert row.closed_requests == len(hours)
        for quantile, estimate in [(0.5, row.median_hours), (0.95, row.p95_hours)]:
            assert (
                (hours < estimate).mean() - tolerance
                <= quantile
                <= (hours <= estimate).mean() + tolerance
            )


def test_closure_times_ignore_daylight_saving(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "service_requests",
        [make_request(1, "2024-03-10T01:00", "2024-03-10T04:30:00.36")],
    )
    assert queries.approx_closure_time_quantiles(
        spark, data_dir
    ).first().median_hours == pytest.approx(3.5001)


def test_approx_service_reach_is_close_to_exact_distinct_counts(spark, data_dir):
    estimated = queries.approx_service_reach(spark, data_dir).toArrow()
    exact = run_sql(duckdb_sql.EXACT_SERVICE_REACH, data_dir)
    assert_same_rows(
        estimated.drop(["communities_reached"]), exact.drop(["communities_reached"])
    )
    joined_df = to_pandas(estimated).merge(
        to_pandas(exact), on=["service_name", "year"], suffixes=("", "_exactly")
    )
    errors = (
        joined_df.communities_reached - joined_df.communities_reached_exactly
    ).abs()
    assert (errors <= np.maximum(2, 0.05 * joined_df.communities_reached_exactly)).all()
