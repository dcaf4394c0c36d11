"""Weak supervision: infer word-level labels for training a tagger from document-level labels."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    xxhash64,
)

from curbcast.llm.frames import sample_per_label, text_or_empty, with_text_columns
from curbcast.llm.texts import Tokens
from curbcast.llm.toxicity import SPANS_SCHEMA
from curbcast.operators.lookup import lookup_join
from curbcast.session import materialize

MAX_EXAMPLES_PER_LABEL = 5000
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# For a word to be a candidate cue, at least this number and this fraction of the texts containing it must be toxic.
MIN_TOXIC_TEXTS = 2
MIN_TOXIC_SHARE = 0.85
ATTRIBUTION_ITERATIONS = 6
# Smoothing: attribution is averaged as if each word occurred in this many extra non-toxic texts, penalising rare words.
NON_TOXIC_PSEUDO_COUNT = 4
MIN_ATTRIBUTION = 0.05


def derive_spans_from_labels(
    documents: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples_per_label: int = MAX_EXAMPLES_PER_LABEL,
) -> DataFrame:
    """Build `text` and `spans` training examples from at most `max_examples_per_label` documents per label (0 and 1).

    Non-toxic texts have no spans; in toxic texts, the spans cover the words from `find_cue_words`. Toxic texts
    with no cue word are dropped because their toxic spans cannot be located. Null keys and labels are also dropped.
    Identical texts are deduplicated and count as toxic if any of their sampled labels is toxic.
    """
    valid_labels = labels.select(
        col(key_col).alias("key"), col(label_col).cast("int").alias("toxic")
    ).filter("toxic in (0, 1)")
    sampled_labels = sample_per_label(
        valid_labels, "toxic", "key", max_examples_per_label
    )
    texts = documents.select(
        col(key_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    sample = materialize(
        texts.join(broadcast(sampled_labels), "key")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    cue_hashes = Tokens.words(find_cue_words(sample)).hashes()

    def find_cue_spans(texts: list[str]) -> list[tuple]:
        words = Tokens.words(texts)
        return [
            (spans,) for spans in words.spans_of(np.isin(words.hashes(), cue_hashes))
        ]

    toxic = with_text_columns(
        sample.filter("toxic = 1"), "text", find_cue_spans, f"spans {SPANS_SCHEMA}"
    ).filter(size("spans") > 0)
    non_toxic = sample.filter("toxic = 0").withColumn(
        "spans", array().cast(SPANS_SCHEMA)
    )
    return toxic.unionByName(non_toxic).drop("toxic")


def find_cue_words(sample: DataFrame) -> list[str]:
    """Return the words that explain the toxic labels in a bounded sample with `text` and `toxic` columns.

    Many words occur only in toxic texts by chance, or because one toxic text has many near-duplicates. Expectation
    maximisation filters these out: in each iteration, every toxic text splits one unit of attribution among its
    candidate words in proportion to their mean attribution. Words that only co-occur with true cues tend to zero.
    """
    words = array_distinct(regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0))
    occurrences = sample.select(
        xxhash64("text").alias("text"), "toxic", explode(words).alias("word")
    )
    candidates = (
        occurrences.groupBy("word")
        .agg(count("*").alias("texts"), F.sum("toxic").alias("toxic_texts"))
        .filter(
            col("toxic_texts")
            >= greatest(lit(MIN_TOXIC_TEXTS), MIN_TOXIC_SHARE * col("texts"))
        )
    )
    matches = (
        lookup_join(occurrences.filter("toxic = 1"), candidates, ["word"])
        .select("word", "text", "texts")
        .toArrow()
    )
    matches = matches.sort_by([("word", "ascending"), ("text", "ascending")])
    vocabulary, first_indices, word_ids = np.unique(
        matches["word"].to_numpy(), return_index=True, return_inverse=True
    )
    _, text_ids = np.unique(matches["text"].to_numpy(), return_inverse=True)
    attribution = np.ones(len(vocabulary))
    for _ in range(ATTRIBUTION_ITERATIONS):
        responsibilities = (
            attribution[word_ids]
            / np.bincount(text_ids, attribution[word_ids])[text_ids]
        )
        attribution = np.bincount(word_ids, responsibilities) / (
            matches["texts"].to_numpy()[first_indices] + NON_TOXIC_PSEUDO_COUNT
        )
    return vocabulary[attribution >= MIN_ATTRIBUTION].tolist()
