"""Base classes for streaming jobs, covering query startup and the directory for each job's checkpoint and tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbcast.session import cached, create_small_df
from curbcast.sources.files import HadoopDirectory
from curbcast.sources.published import PublishedTable

# Without a watermark, per-key state outgrows the heap, so use RocksDB unless the session overrides these settings.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that writes to tables. Restarting it with the same directory resumes from its checkpoint."""

    has_bounded_state = False

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the output sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or with `availableNow` if none is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.sink(self.transform(stream).writeStream)
        with _temporary_conf_defaults(
            self.spark, {} if self.has_bounded_state else ROCKSDB_STATE_STORE_CONF
        ):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class AppendJob(StreamJob):
    """A job with append-only output. Spark's file sink commits each micro-batch exactly once."""

    table_name: str
    schema: str
    partition_columns: tuple[str, ...] = ()

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        path = f"{self.folder}/{self.table_name}"
        return (
            writer.format("parquet")
            .partitionBy(*self.partition_columns)
            .option("path", path)
        )

    def written(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        folder = HadoopDirectory(self.spark, self.folder)
        if not folder.exists(self.table_name):
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(folder / self.table_name)


class UpsertJob(StreamJob):
    """A job that updates published tables with `foreachBatch`."""

    output_mode = "append"
    has_state_store = True

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since the last batch may be replayed after a restart."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode(self.output_mode).foreachBatch(self._store_once)

    def table(self, name: str, schema: str) -> PublishedTable:
        return PublishedTable(
            self.spark, f"{self.folder}/{name}", schema
        ).create_if_missing()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark 4.1 cannot cache the output of a sort-based streaming aggregate; coalescing drops its output ordering.
        batch_df = batch_df.coalesce(max(batch_df.rdd.getNumPartitions(), 1))
        # Fully materialise the batch once, so its state is committed whether `store` reads it partially or repeatedly.
        with cached(batch_df):
            if self.has_state_store:
                batch_df.count()
            self.store(batch_df, batch_id)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
