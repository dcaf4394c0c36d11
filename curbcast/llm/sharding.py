"""Sharding with a fixed number of virtual slots.

Each record hashes to one of thousands of slots, and a small, versioned map assigns each slot to a shard.
Rebalancing or changing the shard count only updates the map, so only records in reassigned slots move.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from curbcast.llm.frames import text_or_empty
from curbcast.operators.passes import block_count
from curbcast.session import materialize, create_small_df, working_name
from curbcast.sources.files import HadoopDirectory

NUM_SHARDS = 24
NUM_SLOTS = 4096
RECORD_OVERHEAD_BYTES = 8
POSITION_BUCKETS = 2**14


def record_size(text_col: str = "text") -> Column:
    """Return a record's size in bytes: its UTF-8 text (0 if null) plus its key."""
    return octet_length(text_or_empty(text_col)).cast("bigint") + RECORD_OVERHEAD_BYTES


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map.

    Identical texts share a slot. `split_texts` holds the hashes of skewed texts, whose duplicates would overflow
    a shard and are therefore salted by key to spread them across slots.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    slot_bytes: list[int]
    split_texts: list[int]

    @classmethod
    def plan(
        cls,
        records: DataFrame,
        num_shards: int,
        key_col: str = "doc_id",
        text_col: str = "text",
        slots: int = NUM_SLOTS,
    ) -> "SlotMap":
        """Build version 1. Shard sizes differ by at most the largest slot's size; empty slots are assigned round-robin."""
        return cls(0, 0, [num_shards] * slots, [0] * slots, []).rebalanced(
            records, num_shards, key_col, text_col
        )

    def rebalanced(
        self,
        records: DataFrame,
        num_shards: int | None = None,
        key_col: str = "doc_id",
        text_col: str = "text",
    ) -> "SlotMap":
        """Return the next version, balanced for the current records. A slot stays on its shard if there is capacity.

        The records are scanned once. The driver collects only one total per slot and at most one text hash
        per shard.
        """
        num_shards = self.shards if num_shards is None else num_shards
        slots = len(self.shard_of_slot)
        if not 0 < num_shards <= slots:
            raise ValueError(f"There must be from 1 to {slots} shards")
        hashed = materialize(
            records.select(
                *_record_hashes(key_col, text_col), record_size(text_col)
            ).toDF("text", "record", "bytes")
        )
        skewed_hashes = _find_skewed_text_hashes(hashed, num_shards)
        slot = _assign_slot(col("text"), col("record"), skewed_hashes, slots)
        totals = dict(hashed.groupBy(slot).sum("bytes").collect())
        slot_bytes = [totals.get(slot_id, 0) for slot_id in range(slots)]
        assignment = _assign_slots_to_shards(slot_bytes, num_shards, self.shard_of_slot)
        return SlotMap(
            self.version + 1, num_shards, assignment, slot_bytes, skewed_hashes
        )

    def assign(
        self, records: DataFrame, key_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add `virtual_slot` and `shard` columns without a shuffle. Also works for records not seen during planning.

        Null texts are treated as empty, null keys are treated like any other key, and duplicate rows are co-located.
        """
        slot_col, shard_col = map(working_name, ("slot", "shard"))
        lookup = create_small_df(
            records.sparkSession,
            enumerate(self.shard_of_slot),
            f"{slot_col} int, {shard_col} int",
        )
        return (
            records.withColumn(
                slot_col,
                _assign_slot(
                    *_record_hashes(key_col, text_col),
                    self.split_texts,
                    len(self.shard_of_slot),
                ),
            )
            .join(broadcast(lookup), slot_col, "left")
            .withColumns({"virtual_slot": col(slot_col), "shard": col(shard_col)})
            .drop(slot_col, shard_col)
        )

    def write(
        self,
        records: DataFrame,
        path: str,
        key_col: str = "doc_id",
        text_col: str = "text",
    ) -> None:
        """Write the records to a new Parquet table partitioned by slot, so that updating the map moves no files."""
        with_slots = self.assign(records, key_col, text_col).drop("shard")
        with_slots.hint("rebalance", "virtual_slot").write.partitionBy(
            "virtual_slot"
        ).parquet(path)

    def shard(self, table: DataFrame, shard_id: int) -> DataFrame:
        """Return one shard of a table written by any version of the map. Only its slots' partitions are read."""
        slots = [
            slot for slot, shard in enumerate(self.shard_of_slot) if shard == shard_id
        ]
        return table.filter(col("virtual_slot").isin(slots))

    def moves_since(self, previous: "SlotMap") -> list[tuple[int, int, int]]:
        """Return (slot, old shard, new shard) for each reassigned slot."""
        assignments = enumerate(
            zip(previous.shard_of_slot, self.shard_of_slot, strict=True)
        )
        return [(slot, old, new) for slot, (old, new) in assignments if old != new]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this version to the directory. Fails if it exists, so concurrent writers cannot overwrite each other."""
        HadoopDirectory(spark, path).create_text(
            _version_file_name(self.version), json.dumps(asdict(self))
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load a saved version (the latest by default), or return None if it does not exist."""
        directory = HadoopDirectory(spark, path)
        version_files = [
            name for name in directory.children() if name.endswith(".json")
        ]
        file_name = (
            max(version_files, default=None)
            if version is None
            else _version_file_name(version)
        )
        return (
            cls(**json.loads(directory.read_text(file_name)))
            if file_name in version_files
            else None
        )

    @classmethod
    def update(
        cls,
        path: str,
        records: DataFrame,
        num_shards: int,
        key_col: str = "doc_id",
        text_col: str = "text",
    ) -> "SlotMap":
        """Save and return the next version: the latest one rebalanced, or an initial plan if none exists."""
        latest = cls.load(records.sparkSession, path)
        updated = (
            latest.rebalanced(records, num_shards, key_col, text_col)
            if latest
            else cls.plan(records, num_shards, key_col, text_col)
        )
        updated.save(records.sparkSession, path)
        return updated


def with_shard_positions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `position`, a contiguous zero-based row index within each `shard`, in hash order.

    Rows with equal `order_by` values get consecutive positions. To avoid sorting a whole shard in one task, each
    shard is split into buckets that are numbered independently and offset by the sizes of the preceding buckets.
    Materialize the input first, as it is read several times.
    """
    bucket_col, offset_col = map(working_name, ("run", "before"))
    num_shards = (df.select(F.max("shard")).first()[0] or 0) + 1
    bucketed = df.withColumn(
        bucket_col,
        pmod(xxhash64(*order_by), lit(block_count(POSITION_BUCKETS, num_shards))),
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col))
    offsets = (
        bucketed.groupBy("shard", bucket_col)
        .count()
        .select("shard", bucket_col, (running_total - col("count")).alias(offset_col))
    )
    local_index = (
        row_number().over(Window.partitionBy("shard", bucket_col).orderBy(*order_by))
        - 1
    )
    return (
        bucketed.join(offsets, ["shard", bucket_col])
        .withColumn("position", col(offset_col) + local_index)
        .drop(bucket_col, offset_col)
    )


def repartition_by_shard(df: DataFrame) -> DataFrame:
    """Repartition for writing: co-locate each shard's rows, splitting large shards across multiple tasks."""
    return df.hint("rebalance", "shard")


def _version_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _record_hashes(key_col: str, text_col: str) -> tuple[Column, Column]:
    """Return the hash of a record's text and the combined hash of its text and key."""
    text_hash = xxhash64(text_or_empty(text_col))
    return text_hash, xxhash64(text_hash, key_col)


def _assign_slot(
    text_hash: Column, record_hash: Column, skewed_hashes: list[int], slots: int
) -> Column:
    return pmod(
        when(text_hash.isin(skewed_hashes), record_hash).otherwise(text_hash),
        lit(slots),
    ).cast("int")


def _find_skewed_text_hashes(hashed: DataFrame, num_shards: int) -> list[int]:
    target_bytes = (hashed.select(F.sum("bytes")).first()[0] or 0) / num_shards
    bytes_per_text = hashed.groupBy("text").agg(F.sum("bytes").alias("bytes"))
    return sorted(
        row.text for row in bytes_per_text.filter(col("bytes") > target_bytes).collect()
    )


def _assign_slots_to_shards(
    slot_bytes: list[int], num_shards: int, previous_assignment: list[int]
) -> list[int]:
    """Keep slots in place up to the mean shard size, then assign the rest, largest first, to the least-loaded shard."""
    target_bytes = sum(slot_bytes) / num_shards
    assignment = [slot % num_shards for slot in range(len(slot_bytes))]
    loads, unassigned = [0] * num_shards, []
    for slot in sorted(
        (slot for slot, size in enumerate(slot_bytes) if size),
        key=lambda slot: -slot_bytes[slot],
    ):
        old_shard = previous_assignment[slot]
        if old_shard < num_shards and (
            loads[old_shard] == 0 or loads[old_shard] + slot_bytes[slot] <= target_bytes
        ):
            assignment[slot] = old_shard
            loads[old_shard] += slot_bytes[slot]
        else:
            unassigned.append(slot)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned:
        load, assignment[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], assignment[slot]))
    return assignment
