import math
import re
from collections import Counter

import numpy as np
import pytest

from curbcast.llm.decontamination import LeakMatchConfig, find_leaks
from curbcast.llm.hamming import HammingIndex, iter_window_fingerprints
from curbcast.llm.simhash import compute_simhash
from curbcast.llm.tables import SCHEMAS
from curbcast.session import create_small_df
from tests.llm.corpus import documents, edited, collect_sorted_values, prose


def benchmark(spark, texts):
    return create_small_df(spark, enumerate(texts), SCHEMAS["benchmark"])


def max_window_similarities(text, items):
    """Yield each item's maximum weighted Jaccard similarity to any window of the text, by brute force."""

    def get_shingles(source):
        words = re.findall(r"\w+", source.lower())
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    item_frequencies = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )

    def sum_weights(shingle_counts):
        return sum(
            count / math.log2(1 + max(item_frequencies[shingle], 1))
            for shingle, count in shingle_counts.items()
        )

    text_shingles = get_shingles(text)
    for item in map(get_shingles, items):
        windows = (
            Counter(text_shingles[i : i + len(item)])
            for i in range(max(len(text_shingles) - len(item), 0) + 1)
        )
        yield max(
            sum_weights(window & Counter(item)) / sum_weights(window | Counter(item))
            for window in windows
        )


@pytest.mark.parametrize("longest", [1, 2, 3, 4, 31, 32, 33])
def test_sliding_window_fingerprints_match_per_window_simhash(longest):
    hashes = np.random.default_rng(2).integers(0, 2**64, 120, np.uint64)
    hashes[40:80] = hashes[40]
    for window_size, fingerprints in enumerate(
        iter_window_fingerprints(hashes, longest), 1
    ):
        expected = [
            compute_simhash(hashes[i : i + window_size])
            for i in range(121 - window_size)
        ]
        assert fingerprints.view(np.int64)[: len(expected)].tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 13, 15])
def test_hamming_index_finds_all_pairs_within_radius(radius):
    rng = np.random.default_rng(radius)
    bit_flips = rng.random((3000, 64)) < rng.random((3000, 1)) / 5
    values = np.packbits(bit_flips, axis=1).view(np.uint64).ravel() ^ rng.integers(
        0, 2**64, dtype=np.uint64
    )
    expected = np.argwhere(np.bitwise_count(values[:, None] ^ values[:40]) <= radius)
    assert HammingIndex(values[:40], radius).search(values) == set(
        map(tuple, expected.tolist())
    )


def test_items_match_case_insensitively_at_any_offset_but_not_across_documents(spark):
    short_item = "kilo lima mike november oscar"
    long_item = prose(2, 60).rstrip(",.")
    filler = prose(3, 30_000)
    halves = " ".join(long_item.split()[:30]), " ".join(long_item.split()[30:])
    uppercased = short_item.upper().replace(" ", "!! ")
    texts = [
        f"😀 {short_item} ka",
        f"{filler} {long_item}",
        uppercased,
        *halves,
        filler,
        None,
        f"{long_item} {short_item} {short_item}",
        "kilo",
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        benchmark(spark, [short_item, long_item, None, "", "kilo"]),
    )
    assert collect_sorted_values(leaks_df, "leaks") == [
        [(2, 31, 0, 1.0)],
        [(len(filler) + 1, len(texts[1]), 1, 1.0)],
        [(0, len(uppercased), 0, 1.0)],
        *[[]] * 4,
        [
            (0, len(long_item), 1, 1.0),
            (len(long_item) + 1, len(long_item) + 30, 0, 1.0),
        ],
        [],
    ]


@pytest.mark.parametrize("items_per_pass", [1000, 3])
def test_leaks_of_edited_and_templated_items_match_brute_force(spark, items_per_pass):
    prompt = prose(0, 40)
    items = [
        *(f"{prompt} {prose(seed, 8)}" for seed in range(1, 6)),
        prose(6, 90),
        prose(7, 30),
    ]
    snippets = [
        items[0],
        f"{prompt} {prose(9, 8)}",
        edited(items[5], 40),
        edited(items[6], 15),
        edited(items[6], 0),
    ]
    texts = [
        *(f"{prose(10)} {snippet} {prose(11)}" for snippet in snippets),
        items[5].rsplit(" ", 5)[0],
        prose(12),
    ]
    expected = [
        {
            item_id: pytest.approx(score)
            for item_id, score in enumerate(max_window_similarities(text, items))
            if score >= 0.8
        }
        for text in texts
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        benchmark(spark, items),
        "text",
        LeakMatchConfig(),
        items_per_pass,
    )
    assert [
        {leak.item_id: leak.similarity for leak in leaks}
        for leaks in collect_sorted_values(leaks_df, "leaks")
    ] == expected
    assert list(map(list, expected)) == [[0], [], [5], [], [6], [5], []]


def test_handles_empty_benchmark_and_duplicate_items(spark):
    corpus = documents(spark, [prose(1)])
    assert collect_sorted_values(find_leaks(corpus, benchmark(spark, [])), "leaks") == [
        []
    ]
    duplicates_df = create_small_df(
        spark, [(7, prose(1)), (7, prose(1)), (None, prose(1))], SCHEMAS["benchmark"]
    )
    assert collect_sorted_values(
        find_leaks(corpus, duplicates_df), "leaks.item_id"
    ) == [[None, 7]]


def test_multi_pass_search_preserves_duplicate_rows_null_texts_and_extra_columns(spark):
    corpus = documents(spark, [f"{prose(2)} {prose(1)}", None, prose(3)]).selectExpr(
        "*", "map(1, 2) AS digest"
    )
    corpus = corpus.unionByName(corpus)
    items_df = create_small_df(
        spark, [(7, prose(1)), (None, prose(1)), (8, prose(2))], SCHEMAS["benchmark"]
    )
    single_pass_df, multi_pass_df = (
        find_leaks(corpus, items_df, items_per_pass=size).orderBy("doc_id")
        for size in (3, 1)
    )
    assert multi_pass_df.columns == single_pass_df.columns
    assert multi_pass_df.collect() == single_pass_df.collect()
    assert (
        collect_sorted_values(multi_pass_df, "leaks.item_id")
        == [[8, None, 7]] * 2 + [[]] * 4
    )
