"""Check jobs that are otherwise only compared with SQL against hand-computed results on synthetic data."""

import math
from datetime import date, timedelta

import pandas as pd
import pytest

from curbcast.plans.breakdowns import queries as breakdowns
from curbcast.plans.closure import queries as closure
from curbcast.plans.communities import queries as communities
from curbcast.plans.ingest.queries import request_exclusion_audit
from curbcast.plans.report.queries import dataset_totals
from curbcast.plans.snow.queries import snow_weather_correlations
from curbcast.sources.tables import CONTINUOUS_MEASURE_COLUMNS
from tests.support import make_request, write_table
from tests.test_communities import make_yearly_requests
from tests.town import make_weather_responses


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or "*").collect()))


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    """One week of data starting on 1 January 2022.

    The last four days have complete lag features and 0, 1, 3 and 2 requests. One request is never closed.
    """
    data_dir = tmp_path_factory.mktemp("week")
    start_date = date(2022, 1, 1)
    default_weather = {
        "weather_code": 1,
        **dict.fromkeys(CONTINUOUS_MEASURE_COLUMNS, 1.0),
    }
    weather = [
        {
            **default_weather,
            "time": start_date + timedelta(offset),
            "snowfall_sum": snowfall,
        }
        for offset, snowfall in enumerate([0, 0, 0, 1, 3, 2, 4])
    ]
    request_dates = ["2022-01-05", *["2022-01-06"] * 2, *["2022-01-07"] * 2]
    write_table(data_dir, "weather_daily", weather)
    write_table(
        data_dir,
        "weather_responses",
        make_weather_responses(pd.DataFrame(weather)).to_dict("records"),
    )
    write_table(data_dir, "snow_services", [{"service_name": "Ploughing"}])
    write_table(data_dir, "communities", [{"comm_code": "01", "site_id": 1}])
    requests = [
        *(make_request(i, day, day) for i, day in enumerate(request_dates)),
        make_request(9, "2022-01-06"),
    ]
    return write_table(data_dir, "service_requests", requests)


def test_weather_correlations(spark, week):
    # Snowfall ranks (1, 3, 2, 4) and request ranks (1, 2, 4, 3) give Spearman's rho = 1 - 6 * 6 / 60.
    # Each day's request count equals the previous day's snowfall, so rho is 1 at lag 1.
    expected = [
        ("rain_sum", None),
        ("snowfall_sum", pytest.approx(0.4)),
        ("snowfall_sum_lag1", pytest.approx(1)),
    ]
    feature_filter = "feature IN ('rain_sum', 'snowfall_sum', 'snowfall_sum_lag1')"
    city_df = snow_weather_correlations(spark, week)
    sites_df = breakdowns.site_weather_correlations(spark, week)
    assert (
        collect_sorted_rows(city_df.where(feature_filter), "feature", "spearman_rho")
        == expected
    )
    assert collect_sorted_rows(city_df.where("strength_rank = 1"), "feature") == [
        ("snowfall_sum_lag1",)
    ]
    assert (
        collect_sorted_rows(
            sites_df.where(feature_filter).where("site_id = 1"),
            "feature",
            "spearman_rho",
        )
        == expected
    )
    assert set(
        collect_sorted_rows(sites_df.where("site_id = 2"), "days", "spearman_rho")
    ) == {(4, None)}


def test_snowfall_correlation_is_strongest_at_one_day_lag(spark, week):
    strongest_df = breakdowns.service_snowfall_lags(spark, week).where("strongest")
    assert collect_sorted_rows(strongest_df, "lag_days", "days", "spearman_rho") == [
        (1, 6, pytest.approx(1))
    ]


def test_slow_rates_with_single_high_demand_day(spark, week):
    assert collect_sorted_rows(breakdowns.slow_rate_by_demand_level(spark, week)) == [
        ("Streets", True, 0, 2, 3, 0, 0.0),
        ("Streets", True, 1, 1, 3, 1, 1 / 3),
    ]


def test_dataset_totals(spark, week):
    assert collect_sorted_rows(dataset_totals(spark, week)) == [(6, 4, 6, 3, 1, 0)]


def test_exclusion_audit_reports_first_matching_rule(spark, tmp_path):
    rows = [
        make_request(1, "2020-05-05", status_description=None, comm_code=None),
        *[
            make_request(
                2, "2020-05-05", "2020-05-04", status_description="Duplicate (Closed)"
            )
        ]
        * 2,
        make_request(3, "2020-05-05", status_description="TO BE DELETED"),
        make_request(4, "2020-05-05", comm_code=None, source=None),
        make_request(5, "2021-05-05", "2021-05-05", status_description="duplicate"),
    ]
    assert collect_sorted_rows(
        request_exclusion_audit(spark, write_table(tmp_path, "service_requests", rows))
    ) == [
        (2020, "deleted", 1, 0, 1, 0, 0),
        (2020, "duplicate", 2, 1, 0, 2, 0),
        (2020, "no_community", 1, 0, 1, 0, 1),
        (2020, "no_status", 1, 0, 1, 0, 0),
        (2021, "kept", 1, 0, 0, 0, 0),
    ]


def test_closure_splits_vocabulary_and_monthly_rates(spark, tmp_path):
    rows = [
        make_request(1, "2023-10-02"),
        *[make_request(2, "2023-12-04", "2023-12-05")] * 2,
        make_request(3, "2023-12-04", "2023-12-05", service_name=None),
        *[make_request(4, "2025-01-06", service_name="Too late")] * 5,
    ]
    data_dir = write_table(tmp_path, "service_requests", rows)
    assert collect_sorted_rows(closure.closure_split_summary(spark, data_dir)) == [
        ("test", 1, 5, 5, 1.0, 4 / 6, 2.0),
        ("train", 3, 4, 1, 0.25, 4 / 6, 2.0),
    ]
    assert collect_sorted_rows(closure.closure_top_categories(spark, data_dir)) == [
        ("agency_responsible", "Streets", 4, 1),
        ("service_name", "MISSING", 1, 2),
        ("service_name", "Ploughing", 3, 1),
    ]
    monthly_df = breakdowns.service_monthly_slow_rates(spark, data_dir).where(
        "service_name = 'Ploughing'"
    )
    assert collect_sorted_rows(
        monthly_df.where("trailing_n > 0"),
        "month_start",
        "n",
        "slow_rate",
        "trailing_slow_rate",
    ) == [
        (date(2023, 10, 1), 1, 1.0, 1.0),
        (date(2023, 11, 1), 0, None, 1.0),
        (date(2023, 12, 1), 2, 0.0, 1 / 3),
        (date(2024, 1, 1), 0, None, 0.0),
        (date(2024, 2, 1), 0, None, 0.0),
    ]


def test_high_demand_days_and_baseline_errors_with_constant_january_training_demand(
    spark, tmp_path
):
    january_train_dates = [
        f"{year}-01-{day:02d}" for year in range(2018, 2024) for day in range(1, 32)
    ]
    request_dates = [*january_train_dates * 2, "2025-01-10", *["2025-01-11"] * 2]
    write_table(tmp_path, "snow_services", [{"service_name": "Ploughing"}])
    data_dir = write_table(
        tmp_path,
        "service_requests",
        [make_request(i, day) for i, day in enumerate(request_dates)],
    )
    # 186 of the 2,191 training days (more than 5%) have two requests, so the high-demand threshold is 2.
    assert collect_sorted_rows(
        breakdowns.service_high_demand_days(spark, data_dir)
    ) == [("Ploughing", date(2025, 1, 11), 2, 2)]
    # The baseline forecast of 2 has an absolute error of 2 on 29 January days and an error of 1 on one day.
    errors_df = breakdowns.community_baseline_errors(spark, data_dir)
    assert collect_sorted_rows(
        errors_df, "train_requests", "test_requests", "mae", "rmse"
    ) == [pytest.approx((372, 3, 59 / 212, math.sqrt(117 / 212)))]


def test_window_features_and_share_lifts_for_two_communities(spark, tmp_path):
    rows = [
        *make_yearly_requests("a", [200, 100, 100, 100, 0], service_name="Bins"),
        *make_yearly_requests("a", [0, 100, 100, 100, 200]),
        *make_yearly_requests("b", [125] * 5),
    ]
    write_table(
        tmp_path,
        "communities",
        [{"comm_code": "a", "label_a": 1}, {"comm_code": "b", "label_a": 2}],
    )
    data_dir = write_table(tmp_path, "service_requests", rows)
    feature_filter = "feature = 'service_share__Bins'"
    window_features_df = communities.community_window_features(spark, data_dir).where(
        feature_filter
    )
    assert collect_sorted_rows(
        window_features_df, "window_name", "comm_code", "raw_value", "z_value"
    ) == [
        ("early", "a", 5 / 8, 1.0),
        ("early", "b", 0.0, -1.0),
        ("late", "a", 3 / 8, 1.0),
        ("late", "b", 0.0, -1.0),
    ]
    lifts_df = (
        communities.segment_share_lift(spark, data_dir)
        .where(feature_filter)
        .drop("feature")
    )
    assert collect_sorted_rows(lifts_df) == [
        (1, 0.5, 0.25, 0.25, 1),
        (2, 0.0, 0.25, -0.25, 3),
    ]
