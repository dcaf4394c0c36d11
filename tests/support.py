"""Helpers for building small tables and comparing results."""

import os
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from curbcast.session import to_struct_type
from curbcast.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return pa.table(connection.sql(sql))


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns are compared using `tolerance` as both the absolute and the relative tolerance.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols + float_cols])
        for table in (actual, expected)
    )
    assert actual.num_rows == expected.num_rows
    for name in exact_cols:
        assert actual[name].equals(expected[name]), name
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
    pd.testing.assert_frame_equal(
        actual.select(float_cols).to_pandas(),
        expected.select(float_cols).to_pandas(),
        rtol=tolerance,
        atol=tolerance,
    )


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def write_table(
    data_dir: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> str:
    """Append one Parquet part file to an input table. Columns missing from a row are written as null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(to_struct_type(SCHEMAS[table_name]))
        )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def backdate_latest_file(data_dir: Path, table_name: str) -> None:
    """Simulate a backfill by setting the latest part file's modification time a year before the previous file's."""
    part_index = len(list((data_dir / f"{table_name}.parquet").iterdir())) - 1
    mtime = (datetime.now() - timedelta(days=365 * part_index)).timestamp()
    os.utime(
        data_dir / f"{table_name}.parquet" / f"part-{part_index}.parquet",
        (mtime, mtime),
    )


def copy_tables(source_dir: str, data_dir: Path, *table_names: str) -> str:
    for table_name in table_names:
        write_table(
            data_dir, table_name, pq.read_table(f"{source_dir}/{table_name}.parquet")
        )
    return str(data_dir)


def at(timestamp: str | None) -> datetime | None:
    return timestamp and datetime.fromisoformat(timestamp)


def make_request(
    request_id: int,
    requested: str,
    closed: str | None = None,
    updated: str | None = None,
    **overrides,
) -> dict:
    """Build a service request row with default values for any columns that are not overridden."""
    return {
        "request_id": request_id,
        "requested_date": at(requested),
        "updated_date": at(updated),
        "closed_date": at(closed),
        "status_description": "Closed" if closed else "Open",
        "source": "Phone",
        "service_name": "Ploughing",
        "agency_responsible": "Streets",
        "location_type": "Parcel",
        "comm_code": "01",
        "comm_name": "NORTH",
        **overrides,
    }


def read_file_contents(directory: Path | str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def read_published_csv(path: Path | str) -> pd.DataFrame:
    """Read a published table without Spark by concatenating all CSV files under `path` in sorted order."""
    return pd.concat(
        [pd.read_csv(part) for part in sorted(Path(path).rglob("*.csv"))],
        ignore_index=True,
    )
