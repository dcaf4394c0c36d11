from collections import Counter, defaultdict

import pytest

from curbcast.llm.sharding import SlotMap, record_size, with_shard_positions
from tests.llm.corpus import documents, collect_sorted_values, prose

# Skewed data: a third of the rows are duplicates of one text, and many have null text.
TEXTS = [
    *(prose(seed // 2, 5 + seed // 2 % 40, "south") for seed in range(1500)),
    *["hot " * 20] * 1000,
    *[None] * 500,
]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, TEXTS)


@pytest.fixture(scope="module")
def planned(corpus):
    return SlotMap.plan(corpus, 6)


def get_shard_sizes(slot_map, corpus):
    bytes_by_shard = Counter()
    for shard, size in slot_map.assign(corpus).select("shard", record_size()).collect():
        bytes_by_shard[shard] += size
    return [bytes_by_shard[shard] for shard in range(slot_map.shards)]


def test_shard_sizes_are_balanced_and_only_hot_keys_are_split(corpus, planned):
    total_bytes = sum(len((text or "").encode()) + 8 for text in TEXTS)
    assert get_shard_sizes(planned, corpus) == pytest.approx(
        [total_bytes / 6] * 6, rel=0.001
    )
    shards_by_text = defaultdict(set)
    for text, shard in planned.assign(corpus).select("text", "shard").collect():
        shards_by_text[text].add(shard)
    assert {text for text, shards in shards_by_text.items() if len(shards) > 1} == {
        "hot " * 20
    }


@pytest.mark.parametrize(("shards", "moved_share"), [(7, 1 / 7), (5, 1 / 6), (6, 0)])
def test_rebalancing_has_near_minimal_data_movement(
    corpus, planned, shards, moved_share
):
    rebalanced_map = planned.rebalanced(corpus, shards)
    total_bytes = sum(rebalanced_map.slot_bytes)
    moves = rebalanced_map.moves_since(planned)
    assert get_shard_sizes(rebalanced_map, corpus) == pytest.approx(
        [total_bytes / shards] * shards, rel=0.01
    )
    assert sum(
        rebalanced_map.slot_bytes[slot] for slot, *_ in moves
    ) / total_bytes == pytest.approx(moved_share, abs=0.01)


def test_rebalanced_map_reads_shards_from_previously_written_slots(
    spark, corpus, tmp_path
):
    initial_map = SlotMap.plan(corpus, 2, slots=16)
    initial_map.write(corpus, str(tmp_path / "slots"))
    rebalanced_map = initial_map.rebalanced(corpus.filter("doc_id < 700"), 3)
    written_df = spark.read.parquet(str(tmp_path / "slots"))
    actual = [
        (doc_id, shard)
        for shard in range(3)
        for (doc_id,) in rebalanced_map.shard(written_df, shard)
        .select("doc_id")
        .collect()
    ]
    assert sorted(actual) == list(
        enumerate(collect_sorted_values(rebalanced_map.assign(corpus), "shard"))
    )


def test_slot_map_versions_are_retained_and_never_overwritten(
    spark, corpus, planned, tmp_path
):
    map_dir = str(tmp_path / "map")
    assert SlotMap.load(spark, map_dir) is None
    first, second = (
        SlotMap.update(map_dir, df, 6)
        for df in (corpus.repartition(5), corpus.filter("doc_id < 900"))
    )
    assert (
        SlotMap.load(spark, map_dir, 1),
        SlotMap.load(spark, map_dir),
        second.version,
    ) == (planned, second, 2)
    with pytest.raises(FileExistsError):
        first.save(spark, map_dir)


def test_map_planned_on_empty_input_distributes_new_records_across_all_shards(corpus):
    assert set(
        collect_sorted_values(SlotMap.plan(corpus.limit(0), 6).assign(corpus), "shard")
    ) == set(range(6))


def test_shard_positions_are_contiguous_with_duplicate_rows(
    corpus, planned, many_partitions
):
    positions = (
        with_shard_positions(planned.assign(corpus.union(corpus)), ["doc_id"])
        .select("shard", "position")
        .collect()
    )
    row_counts = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, position) for shard in range(6) for position in range(row_counts[shard])
    ]
    assert len(positions) == 2 * len(TEXTS)
