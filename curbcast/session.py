"""SparkSession setup, shared scratch storage and execution helpers."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# A task that sorts or hashes this many request rows uses a few hundred megabytes of memory.
ROWS_PER_PARTITION = 500_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. The jobs also run unchanged in any caller-provided session."""
    builder = SparkSession.builder.appName("curbcast").config(
        map={**SESSION_DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="curbcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/curbcast-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def repartition_by_keys(
    frame: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition a DataFrame by `keys` ahead of an aggregation or join, scaling the partition count with `row_count`.

    This replaces that operation's own shuffle, whose partition count is fixed by the session, so its partitions
    grow with the data. The keys should be nearly unique. Data that fits in one partition is returned unchanged.
    """
    if row_count <= ROWS_PER_PARTITION:
        return frame
    default_parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(
        max(math.ceil(row_count / ROWS_PER_PARTITION), default_parallelism), *keys
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def in_parallel(spark: SparkSession, steps: Iterable[Callable[[], Any]]) -> list[Any]:
    """Run independent steps in concurrent threads so their Spark jobs share the cluster. Return results in input order."""
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        return [future.result() for future in [pool.submit(step) for step in steps]]


def working_name(stem: str) -> str:
    """Return a unique temporary column name to avoid collisions with the caller's columns."""
    return f"{stem}_{uuid.uuid4().int % 10**18}"


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model coefficients. Using Arrow makes it a local relation of known size."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
