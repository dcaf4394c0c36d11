"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

    python corpus_pipeline.py DATA OUTPUT

Each stage takes the session, the previous stage's output and the input table directory. All stages but the last
preserve the input schema, including extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from curbcast.llm.decontamination import find_leaks
from curbcast.llm.frames import pack_rows, unpack_rows
from curbcast.llm.mixing import mix_sources, tempered_weights
from curbcast.llm.quality import QualityModel, filter_trusted_documents
from curbcast.llm.sharding import NUM_SHARDS, SlotMap, repartition_by_shard
from curbcast.llm.simhash import drop_near_duplicates
from curbcast.llm.tables import read_table
from curbcast.session import build_session, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and junk-like texts. The junk filter is skipped if there are no good labels."""
    trusted_df = filter_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    return unpack_rows(
        QualityModel.fit(docs, trusted_df).judge(pack_rows(docs, "text")).filter("kept")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts never match."""
    leaks_df = find_leaks(
        pack_rows(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return unpack_rows(leaks_df.filter("size(leaks) = 0"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle the documents, weighting each source by the square root of its size.

    Null counts as a separate source. Upsampled copies keep the original id.
    """
    return unpack_rows(
        mix_sources(pack_rows(docs, "doc_id", "text", "source"), tempered_weights())
    )


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Add `virtual_slot` and `shard` columns, repartition by shard and persist the slot map."""
    return repartition_by_shard(
        SlotMap.update(map_dir or new_scratch_path(spark), docs, NUM_SHARDS).assign(
            docs
        )
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table and return the sharded result.

    Each stage writes to a new directory named after it under `output_dir` (default: the shared scratch space),
    and the next stage reads from there. The final output is partitioned by shard, with `slot_map` stored next to it.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    for name, stage in upstream_stages:
        docs = _write_and_reload(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return _write_and_reload(
        last_stage(spark, docs, sf_dir, f"{output_dir}/slot_map"),
        f"{output_dir}/{last_name}",
        "shard",
    )


def _write_and_reload(df: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    df.write.partitionBy(*partition_columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output).groupBy(
        "shard"
    ).count().orderBy("shard").show(NUM_SHARDS)
