import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import bit_count, col

from curbcast.llm.components import find_connected_components
from curbcast.llm.popcount_join import (
    choose_grid_masks,
    segment_popcounts,
    find_spanning_edges,
    assign_tiles,
)
from curbcast.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from curbcast.session import create_small_df
from tests.llm.corpus import documents, edited, collect_sorted_values, prose


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(hash_value >> bit & 1 for hash_value in hashes) > len(hashes)
    )


def find_component_roots(fingerprints, radius):
    """Return the lowest index in each fingerprint's connected component, by comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a B\tc",
        "É é\xa0x y z w",
        "a b c d e",
        "a a a a a a b",
        prose(1),
    ],
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("segment_bits", [2, 8, 32])
def test_hamming_distance_of_unary_popcounts_equals_manhattan_distance(
    spark, segment_bits
):
    values = np.random.default_rng(1).integers(-(2**63), 2**63, (50, 2))
    counts = (
        np.unpackbits(values.view(np.uint8))
        .reshape(50, 2, -1, segment_bits)
        .sum(axis=3, dtype=int)
    )
    left, right = (segment_popcounts(col(name), segment_bits) for name in "ab")
    distances_df = create_small_df(spark, values.tolist(), "a bigint, b bigint").select(
        bit_count(left.bitwiseXOR(right))
    )
    assert [distance for (distance,) in distances_df.collect()] == np.abs(
        counts[:, 0] - counts[:, 1]
    ).sum(axis=1).tolist()


@pytest.mark.parametrize(
    ("radius", "segment_bits", "block_points"),
    [(4, 2, 2048), (4, 2, 16), (3, 4, 2), (0, 8, 64)],
)
def test_popcount_join_components_match_brute_force(
    spark, radius, segment_bits, block_points
):
    rng = random.Random(radius)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    values += [flip_bits(values[5], rng.randint(0, 4)) for _ in range(150)]
    for _ in range(400):
        values.append(
            flip_bits(rng.choice(values), rng.choice([radius, radius, radius + 1]))
        )
    sorted_values = sorted(set(to_signed_int64(values)))
    root_indices = find_component_roots(
        [value % 2**64 for value in sorted_values], radius
    )
    df = create_small_df(
        spark, zip(to_signed_int64(values), strict=True), "fingerprint bigint"
    )
    actual_roots = dict(
        find_connected_components(
            find_spanning_edges(df, radius, segment_bits, block_points)
        ).collect()
    )
    assert [actual_roots.get(value, value) for value in sorted_values] == [
        sorted_values[i] for i in root_indices
    ]


def test_tiles_pair_singletons_with_all_points_and_limit_replication_of_large_component(
    spark,
):
    large_component = range(1000)
    singletons = range(1000, 1015)
    rows = [(cell, point, 0) for cell in (1, 2) for point in large_component] + [
        (1, point, point) for point in singletons
    ]
    tiles = assign_tiles(
        create_small_df(spark, rows, "cell bigint, fingerprint bigint, root bigint"), 10
    ).toPandas()
    candidate_pairs = {
        pair
        for _, tile in tiles.groupby("tile")
        for pair in combinations(sorted(tile.fingerprint), 2)
    }
    assert candidate_pairs >= {
        (point, singleton) for singleton in singletons for point in range(singleton)
    }
    assert set(tiles.cell) == {1}
    assert (tiles.root == 0).sum() == 2 * len(large_component)
    assert tiles.groupby("tile").size().max() < 40


def test_grid_mask_count_grows_with_point_count():
    assert [
        len(choose_grid_masks(count, 4, 2, 2048))
        for count in (10**3, 10**7, 10**9, 10**10)
    ] == [5, 15, 35, 70]


def test_connected_components_of_long_chain_and_star_graph(spark, many_partitions):
    chain = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(node, 100) for node in range(101, 400)]
    roots = dict(
        find_connected_components(
            create_small_df(spark, edges, "node bigint, lower bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(range(101, 400), 100)


def test_groups_exact_duplicates_near_duplicates_and_blank_texts(spark):
    original = prose(0, 301)
    texts = [
        *map(prose, range(1, 20)),
        None,
        " ",
        *[original] * 20,
        *(edited(original, i * 5) for i in range(60)),
    ]
    expected = list(map(plain_fingerprint, texts))
    groups_df = find_near_duplicate_groups(documents(spark, texts))
    assert collect_sorted_values(groups_df, "fingerprint") == to_signed_int64(expected)
    assert collect_sorted_values(groups_df, "component_id") == find_component_roots(
        expected, 4
    )
    assert len(set(find_component_roots(expected, 4))) < len(set(expected)) - 10


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_keys(spark):
    rows = [
        (2, "a"),
        (1, "A"),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (3, "c"),
        (None, "d"),
        (None, "d"),
        (5, None),
        (6, ""),
    ]
    deduplicated_rows = drop_near_duplicates(
        create_small_df(spark, rows, "doc_id bigint, text string")
    ).collect()
    assert sorted(map(tuple, deduplicated_rows), key=str) == [
        (1, "A"),
        (3, "b"),
        (3, "c"),
        (5, None),
        (None, "d"),
    ]
