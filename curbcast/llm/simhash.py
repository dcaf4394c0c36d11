"""Near-duplicate detection: group documents into connected components of similar SimHash fingerprints."""

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from curbcast.llm.components import find_connected_components
from curbcast.llm.frames import with_text_columns
from curbcast.llm.popcount_join import FINGERPRINT_BITS, find_spanning_edges
from curbcast.operators.lookup import salted_join
from curbcast.session import materialize, working_name

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of a text by applying `compute_simhash` to the XXH64 hashes of its shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle is counted.
    A text shorter than a shingle is treated as a single shingle, and a text with no words returns 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    return compute_simhash(
        np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
        )
    )


def compute_simhash(hashes: np.ndarray) -> int:
    """Return a signed integer with the bits that are set in more than half of the 64-bit hashes."""
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_near_duplicate_groups(
    documents: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return the key, `fingerprint` and `component_id` (the minimum key in its group) of each input row.

    Fingerprints within Hamming distance `max_distance` are linked, with no false negatives. Null and blank texts
    have fingerprint 0, which is matched like any other. Rows with a null key are included; a group with only
    null keys gets a null `component_id`.
    """
    grouped = materialize(
        _group_by_similarity(
            documents, col(key_col), text_col, shingle_words, max_distance
        )
    )
    component_ids = grouped.groupBy("root").agg(F.min("identity").alias("component_id"))
    return salted_join(grouped, component_ids, ["root"]).select(
        col("identity").alias(key_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum key in each group from `find_near_duplicate_groups`, with all its columns.

    Null keys sort last, ties are broken by a hash of the whole row, and exact duplicate rows are kept once.
    """
    other_cols = struct(
        *(
            documents[f"`{name.replace('`', '``')}`"]
            for name in documents.drop(text_col).columns
        )
    )
    row_id = struct(
        isnull(key_col), col(key_col), xxhash64(text_col, other_cols.cast("string"))
    )
    grouped = _group_by_similarity(
        documents, row_id, text_col, shingle_words, max_distance
    )
    row_id_col = working_name("row")
    canonical_ids = grouped.groupBy("root").agg(F.min("identity").alias(row_id_col))
    return (
        documents.withColumn(row_id_col, row_id)
        .dropDuplicates([row_id_col])
        .join(canonical_ids, row_id_col, "left_semi")
        .drop(row_id_col)
    )


def _group_by_similarity(
    documents: DataFrame,
    row_id: Column,
    text_col: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's `identity`, `fingerprint` and `root` (its group's minimum fingerprint). Texts are read once."""
    fingerprinted = with_text_columns(
        documents.select(row_id.alias("identity"), col(text_col).alias("text")),
        "text",
        lambda texts: [(fingerprint(text, shingle_words),) for text in texts],
        "fingerprint bigint",
    )
    fingerprints = materialize(fingerprinted.drop("text"))
    roots = find_connected_components(
        find_spanning_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined = salted_join(fingerprints, roots, ["fingerprint"], "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))
