"""Test the physical plan properties that jobs rely on at scale: pushdown, column pruning, shuffles and skew."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from curbcast.operators import running
from curbcast.operators.lookup import salted_join
from curbcast.operators.passes import apply_to_blocks, hash_block_id
from curbcast.operators.running import with_running_totals
from curbcast.operators.selection import get_latest_records, top_n_per_group
from curbcast.plans.breakdowns import queries as breakdowns
from curbcast.plans.ingest.extracts import (
    aggregate_closure_groups,
    count_community_requests,
    count_daily_snow_requests,
)
from curbcast.sources.tables import read_table
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def requests(spark, tiny_data_dir):
    return read_table(spark, tiny_data_dir, "service_requests")


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_extracts_push_down_filters_and_prune_columns(
    spark, tiny_data_dir, requests, plan_of
):
    snow_plan = plan_of(
        count_daily_snow_requests(
            requests, read_table(spark, tiny_data_dir, "snow_services")
        ),
        "formatted",
    )
    assert get_scanned_columns(snow_plan) == {"requested_date", "service_name"}
    assert "GreaterThanOrEqual(requested_date" in snow_plan
    assert re.search(r"PushedFilters: .*In\(service_name", snow_plan)

    closure_plan = plan_of(aggregate_closure_groups(requests), "formatted")
    assert get_scanned_columns(closure_plan).isdisjoint(
        {"request_id", "updated_date", "comm_code", "comm_name"}
    )
    assert "Not(StringStartsWith(status_description" in closure_plan


def test_join_fallback_for_long_service_list_matches_filter(
    spark, tiny_data_dir, requests, monkeypatch
):
    services = read_table(spark, tiny_data_dir, "snow_services")
    filtered = count_daily_snow_requests(requests, services)
    monkeypatch.setattr("curbcast.plans.ingest.extracts.MAX_FILTERED_SERVICES", 3)
    assert_same_rows(count_daily_snow_requests(requests, services), filtered)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, many_partitions):
    skewed_df = spark.range(8000).withColumn(
        "key", expr("CASE WHEN id > 9 THEN 0 WHEN id > 0 THEN id END")
    )
    lookup = spark.range(5).selectExpr("id AS key", "-id AS value")
    joined = salted_join(skewed_df, lookup, ["key"], "left")
    assert_same_rows(joined, skewed_df.join(lookup, "key", "left"))
    partition_counts = (
        joined.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(F.count("value"))
    )
    assert max(count for _, count in partition_counts.collect()) < 8000 / 3


def test_hot_keys_are_reduced_map_side_before_single_shuffle(requests, plan_of):
    for df in (
        aggregate_closure_groups(requests),
        count_community_requests(requests, "service_name"),
        get_latest_records(requests, ["request_id"], ["updated_date"]),
        top_n_per_group(requests, ["service_name"], ["request_id"], 5, "rank"),
    ):
        _, before_shuffle = plan_of(df).split("Exchange")
        assert "partial" in before_shuffle.lower()


@pytest.mark.parametrize(
    "job",
    [
        breakdowns.site_weather_correlations,
        breakdowns.site_daily_features,
        breakdowns.site_snowstorm_response,
    ],
)
def test_site_windows_share_one_shuffle(spark, tiny_data_dir, plan_of, job):
    after_shuffle, _ = re.split(
        r"Exchange hashpartitioning\(site_id#\w+, \d",
        plan_of(job(spark, tiny_data_dir)),
    )
    assert "Exchange" not in after_shuffle


def test_running_totals_distribute_large_group_across_partitions(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(running, "MAX_UNCUT_ROWS", 1000)
    skewed_df = spark.range(40_000).select(
        lit("hot").alias("group"), (0.5 + col("id") * 1e-15).alias("score"), "id"
    )
    totals = with_running_totals(skewed_df, ["group"], "score", ["id"]).withColumn(
        "task", spark_partition_id()
    )
    partition_stats = (
        totals.groupBy("task")
        .agg(F.count("*").alias("rows"), F.max("running_id").alias("reached"))
        .collect()
    )
    assert max(stats.rows for stats in partition_stats) < 40_000 / 3
    assert max(stats.reached for stats in partition_stats) == sum(range(40_000))


def test_apply_to_blocks_uses_one_shuffle_and_one_partition_per_block(spark, plan_of):
    df = spark.range(1000).withColumn("block", hash_block_id(12, "id"))
    first_rows = apply_to_blocks(
        df, 12, lambda block: block.head(1), "id bigint, block int"
    )
    assert plan_of(first_rows).count("Exchange") == 1
    assert sorted(
        partition_id
        for (partition_id,) in first_rows.select(spark_partition_id()).collect()
    ) == list(range(12))
