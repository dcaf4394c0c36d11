"""Input tables for the corpus jobs, stored at `<data_dir>/<name>.parquet` as a file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
TEXT_TABLE_KEYS = {"documents": "doc_id", "pages": "page_id"}
# Spark's default minimum input split size.
MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. Text tables too small for one split per core are repartitioned, as each row is costly to process."""
    path = f"{data_dir}/{name}.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if (
        name in TEXT_TABLE_KEYS
        and len(df.inputFiles()) < num_cores
        and _get_size_on_disk(spark, path) < num_cores * MIN_SPLIT_BYTES
    ):
        return df.repartition(num_cores, TEXT_TABLE_KEYS[name])
    return df


def _get_size_on_disk(spark: SparkSession, path: str) -> int:
    """Return the total size of the files in bytes, using only the file listing."""
    return (
        spark.read.format("binaryFile").load(path).select(F.sum("length")).first()[0]
        or 0
    )
