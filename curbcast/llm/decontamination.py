"""Detect benchmark contamination in documents.

For each item size, a sliding window over the document yields one SimHash fingerprint per word position. Multi-index
hashing retrieves same-size candidates within a Hamming radius, and exact weighted Jaccard similarity verifies them.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    log2,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from curbcast.llm.frames import text_or_empty, with_text_columns
from curbcast.llm.hamming import HammingIndex, iter_window_fingerprints
from curbcast.llm.simhash import compute_simhash
from curbcast.llm.texts import Tokens
from curbcast.operators.lookup import lookup_join
from curbcast.operators.passes import block_count, hash_block_id
from curbcast.operators.selection import union_by_name
from curbcast.session import materialize, working_name

ITEMS_PER_PASS = 2000
SHINGLES_PER_PASS = 100_000
# Each item size has its own index, so chunks must be this large to amortise loading it into the CPU cache.
SEARCH_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class LeakMatchConfig:
    """Thresholds for matching a window to a benchmark item. Words are case-insensitive alphanumeric runs.

    An exact copy has Hamming distance 0. At similarity 0.8 the distance is about 10 bits and rarely exceeds 15.
    """

    shingle_words: int = 5
    max_distance: int = 15
    min_similarity: float = 0.8


DEFAULT_MATCH_CONFIG = LeakMatchConfig()


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    text_col: str = "text",
    config: LeakMatchConfig = DEFAULT_MATCH_CONFIG,
    items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """Add a `leaks` array with the `start`, `end`, `item_id` and `similarity` of each match, sorted by position.

    `benchmark_df` must have `item_id` and `text` columns. Each item is reported once per document, at its most
    similar window, with ties going to the first. Offsets are in code points and `end` is exclusive. A text shorter
    than an item is compared in full. Null texts never match, nor do items or documents shorter than one shingle.
    A null `item_id` is reported as null.

    The benchmark is counted and shipped to the executors in batches of bounded size; batching does not affect the
    result. A single batch needs one pass and no shuffle. With multiple batches, each pass materializes only its
    matches, which are then joined back to the documents on a hash of the text.
    """
    items_df = materialize(_weight_benchmark_items(benchmark_df, config.shingle_words))
    item_count, shingle_count = items_df.select(
        count("*"), F.sum(F.size("shingles"))
    ).first()
    num_passes = max(
        block_count(item_count, items_per_pass),
        block_count(shingle_count or 0, SHINGLES_PER_PASS),
    )
    id_type = items_df.schema["item_id"].dataType.simpleString()
    leaks_type = (
        f"array<struct<start: int, end: int, item_id: {id_type}, similarity: double>>"
    )

    matches_col, digest_col, salt_col = map(working_name, ("found", "digest", "spread"))

    def search_batch(df: DataFrame, batch_id: int) -> DataFrame:
        batch_items = items_df.filter(
            hash_block_id(num_passes, "item_id", "shingles") == batch_id
        ).collect()
        return with_text_columns(
            df,
            text_col,
            _LeakSearcher(batch_items, config),
            f"{matches_col} {leaks_type}",
            SEARCH_CHUNK_BYTES,
        )

    if num_passes == 1:
        result_df = search_batch(documents_df, 0)
    else:
        text_digest = sha2(text_or_empty(text_col), 256)
        row_hash = xxhash64(struct("*").cast("string"))
        match_dfs = (
            search_batch(documents_df.select(text_col), batch_id).filter(
                F.size(matches_col) > 0
            )
            for batch_id in range(num_passes)
        )
        materialized_dfs = (
            materialize(
                df.select(text_digest.alias(digest_col), matches_col).dropDuplicates(
                    [digest_col]
                )
            )
            for df in match_dfs
        )
        matches_df = (
            union_by_name(materialized_dfs)
            .groupBy(digest_col)
            .agg(flatten(collect_list(matches_col)).alias(matches_col))
        )
        keyed_df = documents_df.withColumns(
            {digest_col: text_digest, salt_col: row_hash}
        )
        result_df = lookup_join(
            keyed_df, matches_df, [digest_col], "left", spread_by=[salt_col]
        )
    sorted_leaks = sort_array(coalesce(matches_col, array().cast(leaks_type)))
    return result_df.withColumn("leaks", sorted_leaks).drop(
        matches_col, digest_col, salt_col
    )


def _hash_shingles(
    words: Tokens, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle hashes, the index of each shingle's first word, and the shingle offsets of each text."""
    hashes, word_starts = words.ngrams(shingle_words)
    return (
        hashes.view(np.int64),
        word_starts,
        np.searchsorted(word_starts, words.bounds),
    )


def _weight_benchmark_items(benchmark_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return the distinct items with their `shingles`, plus `weights` for shingles shared with other items.

    The IDF-style weight is 1 / log2(1 + number of items with the shingle), which down-weights common prompts.
    """

    def shingle_texts(texts: list[str]) -> list[tuple]:
        hashes, _, bounds = _hash_shingles(Tokens.words(texts), shingle_words)
        return [(hashes[start:end],) for start, end in pairwise(bounds)]

    shingled_df = with_text_columns(
        benchmark_df.select("item_id", "text"),
        "text",
        shingle_texts,
        "shingles array<bigint>",
    )
    items_df = materialize(
        shingled_df.filter(F.size("shingles") > 0).select(
            "item_id", "shingles", xxhash64("shingles").alias("wording")
        )
    )
    item_shingles_df = items_df.select(
        "wording", explode("shingles").alias("shingle")
    ).distinct()
    shared_shingles_df = item_shingles_df.groupBy("shingle").count().filter("count > 1")
    weight = struct("shingle", 1 / log2(1 + col("count")))
    weights_df = (
        lookup_join(item_shingles_df, shared_shingles_df, ["shingle"])
        .groupBy("wording")
        .agg(collect_list(weight).alias("weights"))
    )
    return items_df.distinct().join(weights_df, "wording", "left")


class _LeakSearcher:
    """Callable that finds leaks in texts for one batch of benchmark items, indexed by shingle count."""

    def __init__(self, items: Iterable[Row], config: LeakMatchConfig):
        self._rule = config
        self._weights: dict[int, float] = {}
        self._items: dict[int, list[tuple[object, np.ndarray]]] = defaultdict(list)
        for item in items:
            self._weights.update(item.weights or [])
            self._items[len(item.shingles)].append(
                (item.item_id, np.array(item.shingles, np.int64))
            )
        self._indexes = {
            size: HammingIndex(
                np.array([compute_simhash(shingles) for _, shingles in group]).view(
                    np.uint64
                ),
                config.max_distance,
            )
            for size, group in self._items.items()
        }

    def __call__(self, texts: list[str]) -> list[tuple]:
        words = Tokens.words(texts)
        hashes, word_starts, bounds = _hash_shingles(words, self._rule.shingle_words)
        best_matches: list[dict[tuple[int, int], tuple]] = [{} for _ in texts]
        for size, start, item_idx in self._candidates(hashes, bounds):
            text_idx = words.owners[word_starts[start]]
            end = min(start + size, bounds[text_idx + 1])
            if end - start < size and start > bounds[text_idx]:
                continue
            item_id, shingles = self._items[size][item_idx]
            similarity = self._similarity(hashes[start:end], shingles)
            current_best = best_matches[text_idx].get((size, item_idx))
            if similarity >= self._rule.min_similarity and (
                current_best is None or similarity > current_best[-1]
            ):
                span = words.span(
                    word_starts[start],
                    word_starts[end - 1] + self._rule.shingle_words - 1,
                )
                best_matches[text_idx][size, item_idx] = (*span, item_id, similarity)
        return [(list(leaks.values()),) for leaks in best_matches]

    def _candidates(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (window size, window start, item index) for each window within the Hamming radius of an item."""
        lengths = np.diff(bounds)
        prev_fingerprints = np.zeros(len(hashes), np.uint64)
        for size, fingerprints in enumerate(
            iter_window_fingerprints(
                hashes.view(np.uint64), max(self._indexes, default=0)
            ),
            1,
        ):
            # A window that already covers its whole text keeps its previous fingerprint.
            short_text_starts = bounds[:-1][(lengths > 0) & (lengths < size)]
            fingerprints[short_text_starts] = prev_fingerprints[short_text_starts]
            prev_fingerprints = fingerprints
            if size in self._indexes:
                yield from (
                    (size, start, item_idx)
                    for start, item_idx in sorted(
                        self._indexes[size].search(fingerprints)
                    )
                )

    def _similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        """Return the weighted Jaccard similarity of two multisets of shingles."""
        window_shingles = window.tolist()
        item_shingles = item.tolist()
        if set(window_shingles).isdisjoint(item_shingles):
            return 0.0
        intersection_weight = self._mass(
            (Counter(window_shingles) & Counter(item_shingles)).elements()
        )
        return intersection_weight / (
            self._mass(window_shingles)
            + self._mass(item_shingles)
            - intersection_weight
        )

    def _mass(self, shingles: Iterable[int]) -> float:
        return math.fsum(map(self._weights.get, shingles, repeat(1.0)))
