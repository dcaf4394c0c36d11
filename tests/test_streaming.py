"""Streaming jobs must match batch SQL over their full input, despite out-of-order batches and restarts."""

import json
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from curbcast.plans.ingest.duckdb_sql import SNOW_DAILY_COUNTS
from curbcast.session import create_small_df
from curbcast.sources.tables import read_table, stream_table
from curbcast.streaming import duckdb_sql, queries
from curbcast.streaming.requests import DemandAlerts, RequestLanding, SnowCounts
from curbcast.streaming.snowfall import SiteSnowfall
from tests.support import (
    assert_same_rows,
    at,
    backdate_latest_file,
    copy_tables,
    make_request,
    run_sql,
    write_table,
)

STREAMS = {
    queries.stream_request_landing: ("service_requests", duckdb_sql.LANDED_REQUESTS),
    queries.stream_snow_daily_counts: ("service_requests", SNOW_DAILY_COUNTS),
    queries.stream_closure_outcomes: (
        "request_updates",
        duckdb_sql.MONTHLY_CLOSURE_RATES,
    ),
    queries.stream_overdue_requests: ("request_updates", duckdb_sql.OVERDUE_REQUESTS),
    queries.stream_site_snowfall: ("weather_responses", duckdb_sql.SITE_SNOWFALL),
    queries.stream_model_monitor: ("risk_scores", duckdb_sql.MONTHLY_MODEL_METRICS),
}


def crash_before_checkpoint(job_class, run_stream) -> None:
    """Fail a stream after it writes its output tables but before it commits the batch to the checkpoint."""
    original_store = job_class.store

    def store_and_fail(self, batch_df, batch_id):
        original_store(self, batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(job_class, "store", store_and_fail)
        run_stream()


@pytest.mark.parametrize("job", STREAMS)
def test_matches_sql_despite_reordering_duplicates_replay_and_late_file(
    spark, tiny_data_dir, tmp_path, job
):
    source_table, sql = STREAMS[job]
    rows = run_sql(f"FROM {source_table}", tiny_data_dir)
    shuffled_rows = rows.take(np.random.default_rng(6).permutation(len(rows)))
    one_third = len(rows) // 3
    input_dir = copy_tables(tiny_data_dir, tmp_path / "feed", "snow_services")
    output_dir = str(tmp_path / "out")

    write_table(tmp_path / "feed", source_table, shuffled_rows[: 2 * one_third])
    job(spark, input_dir, output_dir)
    # Simulate a crash after the output tables are written but before the checkpoint commit.
    for commit_file in Path(output_dir, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    write_table(tmp_path / "feed", source_table, shuffled_rows[one_third:])
    backdate_latest_file(tmp_path / "feed", source_table)
    assert_same_rows(job(spark, input_dir, output_dir), run_sql(sql, input_dir))


def test_landing_plan_has_no_arrow_operators(spark, tiny_data_dir, tmp_path, capsys):
    RequestLanding(spark, str(tmp_path)).transform(
        stream_table(spark, tiny_data_dir, "service_requests")
    ).explain()
    assert "Arrow" not in capsys.readouterr().out


def test_micro_batches_retain_only_latest_table_version(spark, tmp_path):
    write_table(tmp_path, "snow_services", [{"service_name": "Ploughing"}])
    for request_id in range(20):
        input_dir = write_table(
            tmp_path, "service_requests", [make_request(request_id, "2024-01-05")]
        )
    job = SnowCounts(
        spark, str(tmp_path / "out"), read_table(spark, input_dir, "snow_services")
    )
    job.catch_up(stream_table(spark, input_dir, "service_requests", files_per_batch=1))
    stored_pdfs = [
        pd.read_parquet(path)
        for path in (tmp_path / "out" / "counts").rglob("[!.]*.parquet*")
    ]
    assert pd.concat(stored_pdfs).request_count.tolist() == [20]
    assert job.counts.current().number > 20


def test_response_rewrites_only_partition_for_its_site_and_year(spark, tmp_path):
    job = SiteSnowfall(spark, str(tmp_path / "out"))

    def ingest_and_list_files(site_ids, days):
        body = json.dumps({"daily": {"time": days}})
        responses = [
            {
                "response_id": site_id,
                "site_id": site_id,
                "fetched_at": at(days[0]),
                "body": body,
            }
            for site_id in site_ids
        ]
        job.catch_up(
            stream_table(
                spark,
                write_table(tmp_path, "weather_responses", responses),
                "weather_responses",
            )
        )
        return set(job.site_days.stored.locations())

    initial_files = ingest_and_list_files(range(100), ["2020-06-01", "2021-06-01"])
    assert (
        len(initial_files),
        len(initial_files - ingest_and_list_files([7], ["2021-06-01"])),
        job.result().count(),
    ) == (16, 1, 200)


def make_weather_response(response_id, site_id, days, **measures) -> dict:
    body = json.dumps({"daily": {"time": days, **measures}})
    return {
        "response_id": response_id,
        "site_id": site_id,
        "fetched_at": at("2026-01-01"),
        "body": body,
    }


def test_responses_are_evaluated_once_to_find_partitions_and_once_to_write(
    spark, tmp_path
):
    evaluation_count = spark.sparkContext.accumulator(0)

    def record_evaluation(site_id):
        evaluation_count.add(1)
        return site_id

    input_dir = write_table(
        tmp_path,
        "weather_responses",
        [make_weather_response(1, 1, ["2021-01-01"], snowfall_sum=[2])],
    )
    job = SiteSnowfall(spark, str(tmp_path / "out"))
    batch_df = job.transform(read_table(spark, input_dir, "weather_responses"))
    job.store(
        batch_df.withColumn("site_id", udf(record_evaluation, "bigint")("site_id")), 0
    )
    assert (evaluation_count.value, job.result().collect()) == (
        2,
        [(1, date(2021, 1, 1), 2, 2)],
    )


def test_pruned_measures_still_truncate_or_quarantine_response(spark, tmp_path):
    # Synthetic responses: the first has too few rain values, the second is deliberately malformed.
    days = ["2021-01-01", "2021-01-02"]
    responses = [
        make_weather_response(i, i, days, snowfall_sum=[1, 2], rain_sum=rain)
        for i, rain in enumerate([[0], [0, "x"]])
    ]
    stream_df = stream_table(
        spark,
        write_table(tmp_path, "weather_responses", responses),
        "weather_responses",
    )
    job = SiteSnowfall(spark, str(tmp_path / "out"))
    assert job.transform(stream_df).select("daily.*").columns == [
        "time",
        "snowfall_sum",
    ]
    assert job.catch_up(stream_df).collect() == [(0, date(2021, 1, 1), 1, 1)]
    assert job.quarantine.read().select("body", "reason").collect() == [
        (responses[1]["body"], "malformed")
    ]


def test_rolling_snowfall_spans_year_partitions_with_edge_case_responses(
    spark, tmp_path
):
    # Synthetic responses covering null site IDs, duplicates, empty or invalid data, short arrays and min/max dates.
    site_ids = [None, -1, *range(12)]
    previous_year = [
        make_weather_response(i, site_id, ["2020-12-31"], snowfall_sum=[i])
        for i, site_id in enumerate(site_ids)
    ]
    current_year = [
        make_weather_response(20 + i, site_id, ["2021-01-02"], snowfall_sum=[50])
        for i, site_id in enumerate(site_ids)
    ]
    no_valid_dates = [
        make_weather_response(40, 1, []),
        make_weather_response(41, 1, None),
        make_weather_response(42, 1, [None, "2021-02-30"]),
    ]
    mismatched_lengths = [
        make_weather_response(
            43, 1, ["0001-01-01", "9999-12-31"], snowfall_sum=[1, None, 3]
        ),
        make_weather_response(
            44, 2, ["2021-01-01", "2021-01-02"], snowfall_sum=[7, 9], rain_sum=[0]
        ),
        make_weather_response(45, 3, ["2021-01-02"], snowfall_sum=[9], weather_code=[]),
        make_weather_response(46, 4, ["2021-01-02"]),
    ]
    for responses in (
        previous_year,
        current_year * 2,
        no_valid_dates,
        [],
        mismatched_lengths,
    ):
        input_dir = write_table(tmp_path, "weather_responses", responses)
        site_days_df = queries.stream_site_snowfall(
            spark, input_dir, str(tmp_path / "out")
        )
        assert_same_rows(site_days_df, run_sql(duckdb_sql.SITE_SNOWFALL, input_dir))


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="request_updates"):
        queries.stream_closure_outcomes(spark, str(tmp_path))


def test_alert_threshold_comes_from_training_years_and_persists_across_runs(
    spark, sample_dir, tmp_path
):
    input_dir = copy_tables(
        sample_dir,
        tmp_path / "feed",
        "service_requests",
        "snow_services",
        "weather_daily",
    )
    expected = run_sql(duckdb_sql.HIGH_DEMAND_ALERTS, input_dir)
    assert_same_rows(
        queries.stream_high_demand_alerts(spark, input_dir, str(tmp_path / "out")),
        expected,
    )
    training_requests = run_sql(
        "FROM service_requests WHERE year(requested_date) <= 2023", input_dir
    )
    write_table(tmp_path / "feed", "service_requests", training_requests)
    assert_same_rows(
        queries.stream_high_demand_alerts(spark, input_dir, str(tmp_path / "out")),
        expected,
    )


def test_alert_is_written_exactly_once_in_batch_that_reaches_threshold(spark, tmp_path):
    def ingest_requests(*days, threshold=2, output_name="out"):
        input_dir = write_table(
            tmp_path, "service_requests", [make_request(1, day) for day in days]
        )
        backdate_latest_file(tmp_path, "service_requests")
        snow_services_df = create_small_df(
            spark, [["Ploughing"]], "service_name string"
        )
        job = DemandAlerts(
            spark, str(tmp_path / output_name), snow_services_df, threshold
        )
        job.catch_up(stream_table(spark, input_dir, "service_requests"))
        return job

    assert (
        ingest_requests("2026-01-05", *["2024-07-01", "2023-12-31"] * 2)
        .result()
        .isEmpty()
    )
    crash_before_checkpoint(DemandAlerts, lambda: ingest_requests("2026-01-05"))
    job = ingest_requests("2026-01-05")
    assert job.alerts.read().collect() == [(date(2026, 1, 5), 2, 2, 1)]
    assert job.result().collect() == [(date(2026, 1, 5), 3, 2)]
    assert (
        ingest_requests(threshold=None, output_name="without_threshold")
        .result()
        .isEmpty()
    )


def test_each_request_is_routed_to_exactly_one_table(spark, tiny_data_dir, tmp_path):
    job = RequestLanding(spark, str(tmp_path))
    landed_df = job.catch_up(stream_table(spark, tiny_data_dir, "service_requests"))
    excluded_df = job.excluded()
    expected_df = read_table(spark, tiny_data_dir, "service_requests").distinct()
    assert_same_rows(landed_df.unionByName(excluded_df.drop("reason")), expected_df)
    assert {row.reason for row in excluded_df.collect()} == {
        "no_status",
        "duplicate",
        "deleted",
    }


def test_requests_become_overdue_as_event_time_advances_and_clear_when_closed(
    spark, tmp_path
):
    def ingest_and_get_overdue(update_id, request):
        input_dir = write_table(
            tmp_path, "request_updates", [{"update_id": update_id, **request}]
        )
        overdue_df = queries.stream_overdue_requests(
            spark, input_dir, str(tmp_path / "out")
        )
        return dict(overdue_df.select("request_id", "days_open").collect())

    assert (
        ingest_and_get_overdue(
            1, make_request(1, "2024-01-01T00:01", updated="2024-01-08T23:59")
        )
        == {}
    )
    assert ingest_and_get_overdue(
        3, make_request(2, "2023-01-01", "2024-01-09", updated="2024-01-09")
    ) == {1: 8}
    assert ingest_and_get_overdue(
        2, make_request(2, "2023-01-01", updated="2024-01-09")
    ) == {1: 8}
    assert (
        ingest_and_get_overdue(
            4, make_request(1, "2024-01-01", "2024-01-10", updated="2024-01-10")
        )
        == {}
    )


def test_closure_rates_exclude_superseded_versions(spark, tmp_path):
    def ingest_and_get_rates(update_id, request):
        input_dir = write_table(
            tmp_path, "request_updates", [{"update_id": update_id, **request}]
        )
        return queries.stream_closure_outcomes(
            spark, input_dir, str(tmp_path / "out")
        ).collect()

    # The first timestamp falls in the DST gap; localized to a time zone, it would sort after the second.
    first_version = make_request(2**62 + 1, "2024-01-01", updated="2024-03-10T02:30")
    second_version = make_request(
        2**62 + 1,
        "2024-02-01",
        "2024-02-02",
        updated="2024-03-10T03:10",
        agency_responsible=None,
    )
    assert ingest_and_get_rates(2, first_version) == [
        (date(2024, 1, 1), "Streets", 1, 1, 1.0)
    ]
    assert ingest_and_get_rates(1, second_version) == [
        (date(2024, 2, 1), "MISSING", 1, 0, 0.0)
    ]
    assert (
        ingest_and_get_rates(
            3, {**second_version, "status_description": "TO BE DELETED"}
        )
        == []
    )


def test_upserted_day_updates_rolling_sums_in_next_month(spark, tmp_path):
    job = SiteSnowfall(spark, str(tmp_path / "out"))

    def ingest_and_get_rolling_sums(response_id, fetched_at, snowfall_by_day):
        body = snowfall_by_day and json.dumps(
            {
                "daily": {
                    "time": list(snowfall_by_day),
                    "snowfall_sum": list(snowfall_by_day.values()),
                }
            }
        )
        response = {
            "response_id": response_id,
            "site_id": 1,
            "fetched_at": at(fetched_at),
            "body": body,
        }
        input_dir = write_table(tmp_path, "weather_responses", [response])
        site_days_df = job.catch_up(stream_table(spark, input_dir, "weather_responses"))
        return [row.snowfall_3day for row in sorted(site_days_df.collect())]

    assert ingest_and_get_rolling_sums(
        1, "2026-01-02", {"2021-01-01": None, "2021-01-02": 2, "2021-01-03": 4}
    ) == [None, 2, 6]
    assert ingest_and_get_rolling_sums(2, "2026-01-02", {"2020-12-31": 8}) == [
        8,
        8,
        10,
        6,
    ]
    assert ingest_and_get_rolling_sums(3, "2026-01-01", {"2021-01-02": 99}) == [
        8,
        8,
        10,
        6,
    ]
    assert ingest_and_get_rolling_sums(4, "2026-01-03", None) == [8, 8, 10, 6]
    assert job.quarantine.read().select("response_id", "reason").collect() == [
        (4, "no_body")
    ]
