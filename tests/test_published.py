import random
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, lit, raise_error, when

from curbcast.session import (
    materialize,
    new_scratch_path,
    get_shared_dir,
    create_small_df,
)
from curbcast.sources.files import HadoopDirectory
from curbcast.sources.published import (
    CorruptTableError,
    MissingTableError,
    EmptyResultError,
    PublishedTable,
    publish,
)
from tests.support import (
    assert_same_rows,
    count_jobs,
    read_file_contents,
    read_published_csv,
)

# Synthetic empty and near-empty tables, as (schema, rows, whether reading the table back returns any rows).
EMPTY_TABLE_CASES = [
    ("a string, b int", [], False),
    ('`"é",""` string, ` ü,` int', [], False),
    ("a string, b int", [(None, None)], True),
    ("a string, b int", [(None, None)] * 200, True),
    ("a string", [("",)] * 200, True),
    ("a string", [(None,)] * 200, False),
]


@pytest.fixture
def table(spark, tmp_path):
    return PublishedTable(spark, str(tmp_path / "numbers"), "id bigint", "csv")


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic strings, deliberately built from tokens that need special handling in CSV.
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "\x00",
        "﻿",
        "é",
        "é",
        "null",
        "\\N",
    ]
    rng = random.Random(0)
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(3000)),
    ]
    df = create_small_df(
        spark,
        [(text, i / 7, text) for i, text in enumerate(texts)],
        "first string, x double, last string",
    )
    assert_same_rows(publish(df, str(tmp_path / "texts")), df, tolerance=0)


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(spark.range(3))
    failing_df = spark.range(100).select(
        when(col("id") < 90, col("id")).otherwise(raise_error(lit("stopped")))
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df.toDF("id"))
    assert collect_sorted_ids(table.read()) == [0, 1, 2]


def test_replace_exposes_only_current_rows_and_archives_previous_run(
    spark, table, tmp_path
):
    path = table.folder.path
    publish(spark.range(3), path)
    spark.range(9).write.csv(f"{path}/_staging/stopped", header=True)
    previous_contents = read_file_contents(path).values()
    table.replace(spark.range(5, 7))
    assert (
        read_published_csv(path).id.tolist()
        == collect_sorted_ids(spark.read.csv(path, "id bigint", header=True))
        == [5, 6]
    )
    assert set(previous_contents) <= set(
        read_file_contents(tmp_path / "numbers" / "_retired").values()
    )


def test_writer_cleans_up_its_own_previous_versions(spark, table):
    file_counts = set()
    for row_count in range(1, 21):
        table.replace(spark.range(0, row_count, 1, 1))
        file_counts.add(len(read_file_contents(table.folder.path)))
    assert len(file_counts) == 1


def test_commit_survives_writer_crash_while_moving_files(spark, table, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(PublishedTable, "_expose", lambda self, commit: None)
        table.put_part("1", spark.range(3))
    reopened_table = PublishedTable.at(spark, table.folder.path)
    assert collect_sorted_ids(reopened_table.read()) == [0, 1, 2]
    reopened_table.put_part("2", spark.range(3, 4))
    assert read_published_csv(table.folder.path).id.tolist() == [0, 1, 2, 3]


def test_require_rows_rejects_empty_result_without_creating_table(spark, table):
    with pytest.raises(EmptyResultError):
        table.replace(spark.range(0), require_rows=True)
    assert not table.is_finished()
    with pytest.raises(MissingTableError):
        table.read()


def test_require_rows_runs_no_extra_spark_jobs_for_csv(spark, table):
    df = spark.range(1000)
    baseline_job_count = count_jobs(spark, lambda: table.replace(df))
    assert (
        count_jobs(spark, lambda: table.replace(df, require_rows=True))
        == baseline_job_count
    )


@pytest.mark.parametrize(("schema", "rows", "has_rows"), EMPTY_TABLE_CASES)
def test_require_rows_raises_iff_table_reads_back_empty(
    spark, tmp_path, schema, rows, has_rows
):
    table = PublishedTable(spark, str(tmp_path), schema, "csv")
    with nullcontext() if has_rows else pytest.raises(EmptyResultError):
        table.replace(create_small_df(spark, rows, schema), require_rows=True)
    assert table.exists() == has_rows


def test_is_finished_runs_no_spark_jobs_for_csv(spark, table):
    table.replace(spark.range(1000))
    reopened_table = PublishedTable.at(spark, table.folder.path)
    assert count_jobs(spark, reopened_table.is_finished) == 0
    assert reopened_table.is_finished()


@pytest.mark.parametrize(("schema", "rows", "has_rows"), EMPTY_TABLE_CASES)
def test_is_finished_iff_table_reads_back_non_empty(
    spark, tmp_path, schema, rows, has_rows
):
    assert (
        publish(create_small_df(spark, rows, schema), str(tmp_path)).isEmpty()
        != has_rows
    )
    assert PublishedTable.at(spark, str(tmp_path)).is_finished() == has_rows


def test_is_finished_raises_on_schema_mismatch(spark, table):
    publish(
        create_small_df(spark, [(1, "one")], "id bigint, description string"),
        table.folder.path,
    )
    with pytest.raises(Exception, match="CSV header"):
        table.is_finished()


def test_detects_truncated_data_file(spark, table):
    table.replace(spark.range(100).coalesce(1))
    (data_file,) = map(Path, table.locations())
    data_file.write_bytes(data_file.read_bytes()[:50])
    assert not table.is_finished()
    with pytest.raises(CorruptTableError):
        table.read()


def test_partitions_are_overwritten_or_dropped_independently(spark, table):
    partition_key = floor(col("id") / 10)
    table.replace_parts([], spark.range(0, 30, 5), partition_key)
    unchanged_paths = table.locations(["0"])
    table.replace_parts(["1", "2"], spark.range(11, 13), partition_key)
    assert collect_sorted_ids(table.read()) == [0, 5, 11, 12]
    assert table.locations(["0"]) == unchanged_paths
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_parts(["1"], spark.range(3), partition_key)


def test_put_part_is_idempotent(spark, table):
    for partition_name in ("1", "2", "2"):
        table.put_part(partition_name, spark.range(int(partition_name)))
    assert collect_sorted_ids(table.read()) == [0, 0, 1]


def test_commit_file_is_never_overwritten(spark, tmp_path):
    directory = HadoopDirectory(spark, str(tmp_path))
    directory.create_text("commit", "first")
    with pytest.raises(FileExistsError):
        directory.create_text("commit", "second")
    assert directory.read_text("commit") == "first"


def test_scratch_and_checkpoint_paths_are_under_shared_dir(spark):
    assert new_scratch_path(spark).startswith(get_shared_dir(spark))
    assert materialize(spark.range(3)).count() == 3
    assert get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_spark)
