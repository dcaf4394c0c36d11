import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from curbcast.plans.ingest import queries
from curbcast.plans.ingest.extracts import (
    CLOSURE,
    SNOW_DAILY,
    aggregate_closure_groups,
    count_community_requests,
    count_daily_snow_requests,
)
from curbcast.plans.ingest.pages import load_pages
from curbcast.plans.ingest.run import get_manifest_table, publish_extracts, run_ingest
from curbcast.plans.ingest.weather import QUARANTINE_SCHEMA
from curbcast.sources.published import EmptyResultError, PublishedTable
from curbcast.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_same_rows,
    at,
    copy_tables,
    read_file_contents,
    read_published_csv,
    make_request,
    write_table,
)


def test_extracts_handle_boundary_cases(spark, tmp_path):
    write_table(tmp_path, "snow_services", [{"service_name": "Ploughing"}])
    rows = [
        make_request(1, "2024-03-03T00:01", "2024-03-10T23:59"),
        make_request(2, "2024-03-03T23:59", "2024-03-11T00:00"),
        make_request(3, "2024-03-10T02:30", "2024-03-01"),
        make_request(4, "2024-03-10"),
        make_request(4, "2024-03-10"),
        *(
            make_request(5, "2024-03-10", status_description=status)
            for status in [None, "Duplicate (Open)", "TO BE DELETED"]
        ),
        make_request(
            6,
            "2025-12-31T00:00",
            status_description="duplicate",
            service_name="ploughing",
            comm_code=None,
        ),
        make_request(7, "2025-12-31T13:00"),
    ]
    data_dir = write_table(tmp_path, "service_requests", rows)
    requests = read_table(spark, data_dir, "service_requests")

    groups = aggregate_closure_groups(requests).select(
        "year", "month", "day_of_week", "n", "quick"
    )
    assert sorted(groups.collect()) == [(2024, 3, 0, 5, 2), (2025, 12, 3, 1, 0)]
    snow_counts = count_daily_snow_requests(
        requests, read_table(spark, data_dir, "snow_services")
    )
    assert sorted(snow_counts.collect()) == [
        (date(2024, 3, 3), "Ploughing", 2),
        (date(2024, 3, 10), "Ploughing", 6),
    ]
    assert sorted(count_community_requests(requests).collect()) == [
        (2024, "01", "NORTH", 5),
        (2025, "01", "NORTH", 1),
    ]


def test_failed_ingest_writes_no_manifest_and_resumes_on_rerun(
    spark, tiny_data_dir, tmp_path
):
    data_dir = copy_tables(
        tiny_data_dir, tmp_path / "data", "service_requests", "snow_services"
    )
    write_table(tmp_path / "data", "weather_responses", [])
    extracts_dir = tmp_path / "extracts"
    with pytest.raises(EmptyResultError):
        run_ingest(spark, data_dir, str(extracts_dir))
    assert not get_manifest_table(spark, str(extracts_dir)).exists()

    files_before_rerun = read_file_contents(extracts_dir / "closure")
    copy_tables(tiny_data_dir, tmp_path / "data", "weather_responses")
    actions = {
        row.extract_name: row.action
        for row in run_ingest(spark, data_dir, str(extracts_dir)).collect()
    }
    assert actions.pop("weather") == "written"
    assert set(actions.values()) == {"kept"}
    assert read_file_contents(extracts_dir / "closure") == files_before_rerun
    manifest = get_manifest_table(spark, str(extracts_dir)).read().first()
    assert manifest.closure_window == [date(2021, 1, 1), date(2025, 12, 31)]
    assert len(manifest.snow_services) == 7


def test_empty_and_partially_written_extracts_are_rebuilt(
    spark, tiny_data_dir, tmp_path
):
    groups = aggregate_closure_groups(
        read_table(spark, tiny_data_dir, "service_requests")
    )
    groups.filter(col("year") == 2021).write.csv(
        str(tmp_path / "closure" / "_staging" / "stopped"), header=True
    )
    snow_table = SNOW_DAILY.table(spark, str(tmp_path))
    snow_table.replace(spark.createDataFrame([], snow_table.schema))
    assert publish_extracts(
        spark, tiny_data_dir, str(tmp_path), [SNOW_DAILY, CLOSURE]
    ) == ["written", "written"]
    assert_same_rows(CLOSURE.read(spark, str(tmp_path)), groups)
    assert len(read_published_csv(tmp_path / "closure")) == groups.count()


def record(request_id="7", requested_date="2021-03-14T02:30:00.000", **fields):
    return {"request_id": request_id, "requested_date": requested_date, **fields}


def pages(*attempts):
    return [
        {
            "page_id": page_id,
            "page_offset": offset,
            "fetched_at": at("2026-01-01"),
            "body": body,
        }
        for page_id, (offset, body) in enumerate(attempts)
    ]


def test_load_pages_handles_retries_malformed_bodies_and_invalid_records(
    spark, tmp_path
):
    # All response bodies are synthetic, and most are intentionally malformed.
    valid_body = json.dumps([record()])
    malformed = [
        None,
        "",
        "null",
        valid_body[:-1],
        valid_body + " x",
        valid_body + "]",
        valid_body[1:-1],
        valid_body.replace('"', "'"),
    ]
    malformed += [
        json.dumps([record(), non_object]) for non_object in (None, 3, [], "text")
    ]
    malformed += [
        valid_body + suffix
        for suffix in (
            '],"x":[',
            ',"x":null',
            '},"x":{"y":1',
            f'}},"found":{{"x":{valid_body}',
        )
    ]
    records = [
        record(
            "007", source=' a"\n', service_name="", unknown={"x": 1}, closed_date=None
        ),
        record(None),
        *(record(text) for text in ("-1", "1.0", " 1", "1\n", "١", str(2**63))),
        record(requested_date=None),
        record(requested_date="2021-02-30T00:00:00.000"),
        *(
            record(closed_date=text)
            for text in ("", "2021-03-04T05:06:07", "2021-03-04T24:00:00.000")
        ),
        record(updated_date="2021-03-04T23:59:60.000"),
        record(str(2**63 - 1)),
    ]
    attempts = [
        *((offset, body) for offset in (0, 40) for body in malformed),
        (0, json.dumps(records)),
        (0, valid_body),
    ]
    data_dir = write_table(
        tmp_path, "request_pages", pages(*attempts, (80, " [ ] "), (80, valid_body))
    )
    result = load_pages(
        read_table(spark, data_dir, "request_pages"), str(tmp_path / "out")
    )

    accepted = result.accepted.select(
        "record_number", "request_id", "requested_date", "source", "service_name"
    )
    dst_gap_time = at("2021-03-14T02:30")
    assert sorted(accepted.collect()) == [
        (1, 7, dst_gap_time, ' a"\n', ""),
        (15, 2**63 - 1, dst_gap_time, None, None),
    ]
    assert dict(result.rejected.groupBy("reason").count().collect()) == {
        "missing_request_id": 1,
        "unreadable_request_id": 6,
        "missing_requested_date": 1,
        "unreadable_requested_date": 1,
        "unreadable_closed_date": 3,
        "unreadable_updated_date": 1,
    }
    assert result.missing_offsets.collect() == [(40, len(malformed))]


def test_page_load_raises_without_records(spark, tmp_path):
    with pytest.raises(EmptyResultError):
        queries.request_pages_load(
            spark, write_table(tmp_path, "request_pages", pages((0, "[]")))
        )


def test_weather_flatten_deduplicates_days_and_quarantines_malformed_responses(
    spark, tmp_path
):
    def make_body(dates, **measures):
        return json.dumps({"daily": {**measures, "time": dates}}, indent=1)

    # All responses are synthetic; all but the first four are intentionally malformed.
    bodies = [
        (
            "2026-01-02",
            make_body(
                ["2020-01-01", "2020-01-02"], rain_sum=[None, 1], snowfall_sum=None
            ),
        ),
        ("2026-01-01", make_body(["2020-01-01"], rain_sum=[9], snowfall_sum=[9])),
        (
            "2026-01-02",
            make_body(
                ["2020-01-02", "2020-01-02", "2020-01-03"],
                rain_sum=[2, 3],
                weather_code=[1, 71, 3],
            ),
        ),
        (
            "2026-01-02",
            make_body(
                [None, "2020-02-30", "2020-1-5", "2020-01-06T00:00", "2020-02-29"]
            ),
        ),
        *(
            ("2026-02-01", make_body(["2020-01-01"], rain_sum=[value]))
            for value in ("1", True, float("nan"), [1])
        ),
        *(
            ("2026-02-01", body)
            for body in (
                None,
                '{"error": true}',
                make_body(None),
                make_body(["2020-01-01"])[:-1],
            )
        ),
    ]
    responses = [
        {
            "response_id": response_id,
            "site_id": 1,
            "fetched_at": at(fetched_at),
            "body": body,
        }
        for response_id, (fetched_at, body) in enumerate(bodies)
    ]
    data_dir = write_table(tmp_path, "weather_responses", responses)
    output_dir = tmp_path / "out"
    daily_weather = queries.weather_response_flatten(spark, data_dir, str(output_dir))

    assert sorted(
        daily_weather.select(
            "weather_date", "weather_code", "rain_sum", "snowfall_sum", "response_id"
        ).collect()
    ) == [
        (date(2020, 1, 1), None, None, None, 0),
        (date(2020, 1, 2), 71, 3.0, None, 2),
        (date(2020, 2, 29), None, None, None, 3),
    ]
    quarantine = PublishedTable(
        spark, str(output_dir / "weather_quarantine"), QUARANTINE_SCHEMA
    ).read()
    assert sorted(row.response_id for row in quarantine.collect()) == list(range(4, 12))
    raw = PublishedTable(
        spark, str(output_dir / "weather_raw"), SCHEMAS["weather_responses"]
    ).read()
    assert_same_rows(raw, read_table(spark, data_dir, "weather_responses"))


@pytest.fixture
def change_feed(tmp_path):
    initial_rows = [
        *[make_request(1, "2024-01-05", "2024-01-06", updated="2024-01-06")] * 2,
        make_request(2, "2024-02-05"),
        make_request(3, "2024-03-05", updated="2024-03-20"),
        make_request(4, "2024-04-05", updated="2024-04-05"),
    ]
    updates = [
        make_request(1, "2024-01-05", "2024-01-07", updated="2024-01-06"),
        make_request(
            1, "2024-01-05", updated="2024-01-06", status_description="Reopened"
        ),
        make_request(2, "2024-06-05", "2024-06-06", updated="2000-01-01"),
        make_request(3, "2024-03-05", "2024-03-06", updated="2024-03-19"),
        make_request(
            4, "2024-04-05", updated="2024-04-06", status_description="TO BE DELETED"
        ),
        make_request(5, "2026-01-05", updated="2026-01-05"),
    ]
    write_table(tmp_path, "service_requests", initial_rows)
    return write_table(
        tmp_path,
        "request_updates",
        [{"update_id": n, **row} for n, row in enumerate(updates)] * 2,
    )


def test_coverage_gaps_include_start_middle_end_and_sites_without_valid_responses(
    spark, tmp_path
):
    bodies = {
        1: json.dumps(
            {
                "daily": {
                    "time": ["2017-06-01", "2018-01-02", "2018-01-02", "2025-12-30"]
                }
            }
        ),
        2: None,
    }
    rows = [
        {"response_id": site_id, "site_id": site_id, "body": body}
        for site_id, body in bodies.items()
    ]
    gaps = queries.weather_coverage_gaps(
        spark, write_table(tmp_path, "weather_responses", rows)
    )
    assert sorted(
        (gap.site_id, str(gap.first_day), str(gap.last_day), gap.days)
        for gap in gaps.collect()
    ) == [
        (1, "2018-01-01", "2018-01-01", 1),
        (1, "2018-01-03", "2025-12-29", 2918),
        (1, "2025-12-31", "2025-12-31", 1),
        (2, "2018-01-01", "2025-12-31", 2922),
    ]


def test_field_changes_count_filled_nulls_and_base_table_diffs_but_not_duplicates(
    spark, tmp_path
):
    updates = [
        make_request(1, "2024-01-31", source=None),
        make_request(1, "2024-02-01", source=""),
    ]
    updates += [make_request(2, "2024-01-09")] * 2
    write_table(
        tmp_path,
        "service_requests",
        [make_request(2, "2024-01-09", comm_code="02"), make_request(3, "2024-01-09")],
    )
    field_changes = queries.submitted_field_changes(
        spark, write_table(tmp_path, "request_updates", updates)
    )
    assert dict(
        field_changes.filter("changed > 0").select("field", "changed_share").collect()
    ) == {
        "requested_date": 0.5,
        "source": 0.5,
        "comm_code": 0.5,
    }
