"""Toxic span tagging and document scoring with a word-level linear-chain conditional random field (CRF)."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, size

from curbcast.llm.chain import compute_chain_marginals
from curbcast.llm.frames import text_or_empty, with_text_columns
from curbcast.llm.ftrl import FtrlOptimiser
from curbcast.llm.pooling import Pooling
from curbcast.llm.texts import Tokens
from curbcast.session import working_name

# Features are the word itself and its prefixes and suffixes of these lengths, each hashed into its own bucket range.
PREFIX_LENGTHS = (5, 8)
SUFFIX_LENGTHS = (6,)
NUM_BUCKETS = 2**18
# The feature weights are followed by the bias and the cohesion (the transition weight between adjacent toxic words).
BIAS_INDEX = NUM_BUCKETS * (1 + len(PREFIX_LENGTHS) + len(SUFFIX_LENGTHS))
COHESION_INDEX = BIAS_INDEX + 1

# Toxic words are rare. This prior makes unseen words default to non-toxic.
PRIOR_LOG_ODDS = -6.0
TOXICITY_THRESHOLD = 0.5
# Rounding removes floating-point noise in the marginals, which depends on the text's position in its batch.
SCORE_DECIMALS = 10
OPTIMISER = FtrlOptimiser(rate=1.5, damping=0.3, l1=0.05, l2=0.01)

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ToxicityTagger:
    """CRF weights (hashed word features, then bias and cohesion) and the pooling model that scores documents."""

    weights: np.ndarray
    pooling: Pooling

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        text_col: str = "text",
        spans_col: str = "spans",
        optimiser: FtrlOptimiser = OPTIMISER,
    ) -> "ToxicityTagger":
        """Train by maximising the conditional likelihood of the tags. A word is toxic if it overlaps a labelled span.

        Spans are structs of `start` and exclusive `end`, in code points. Rows with null spans are unlabelled and
        skipped, and spans containing a null are ignored. If only document-level labels are available, build the
        examples with `weak_labels.derive_spans_from_labels`. The pooling model is then trained to distinguish
        texts with spans from texts without.
        """
        valid_spans = F.filter(
            col(spans_col).cast(SPANS_SCHEMA), lambda span: span["start"] < span["end"]
        )
        labelled = examples.select(
            make_valid_utf8(text_or_empty(text_col)).alias("text"),
            valid_spans.alias("spans"),
        ).dropna()
        weights = optimiser.fit(
            labelled, _negative_log_likelihood, (COHESION_INDEX + 1,)
        )
        texts = labelled.select("text", (size("spans") > 0).alias("toxic"))
        tagged = _with_toxicity_columns(texts, "text", weights, "highest", "second")
        return cls(
            weights,
            Pooling.fit(tagged, tagged.highest, tagged.toxic_share, tagged.toxic),
        )

    def tag(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `score`, `toxic_share`, `spans` and `predicted`, based on each word's marginal probability of being toxic.

        `score` pools the marginals and `toxic_share` is their mean. `predicted` is 1 if the score is at least 0.5.
        Spans are runs of words with a marginal of at least 0.5. Two such words always flag a text, but a single
        one may not. Null texts and texts with no words score 0.
        """
        top1_col, top2_col = map(working_name, ("highest", "second"))
        return (
            _with_toxicity_columns(
                documents, text_col, self.weights, top1_col, top2_col
            )
            .withColumn(
                "score",
                self.pooling.score(col(top1_col), col(top2_col), col("toxic_share")),
            )
            .withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))
            .drop(top1_col, top2_col)
        )


def _with_toxicity_columns(
    df: DataFrame, text_col: str, weights: np.ndarray, top1_col: str, top2_col: str
) -> DataFrame:
    """Add each text's two highest marginals under the given column names, plus `toxic_share` and `spans`."""
    schema = f"{top1_col} double, {top2_col} double, toxic_share double, spans {SPANS_SCHEMA}"
    return with_text_columns(df, text_col, partial(_tag_texts, weights), schema)


def _tag_texts(weights: np.ndarray, texts: list[str]) -> Iterator[tuple]:
    words = Tokens.words(texts)
    marginals = _compute_marginals(
        weights, _compute_feature_indices(words), words.opens_text()
    )[0].round(SCORE_DECIMALS)
    for text_marginals, spans in zip(
        np.split(marginals, words.bounds[1:-1]),
        words.spans_of(marginals >= TOXICITY_THRESHOLD),
        strict=True,
    ):
        top2, top1 = np.partition(np.append(text_marginals, [0, 0]), -2)[-2:].tolist()
        yield top1, top2, math.fsum(text_marginals.tolist()) / max(
            len(text_marginals), 1
        ), spans


def _compute_feature_indices(words: Tokens) -> np.ndarray:
    """Return indices into the weight vector, with one row per feature type and one column per word."""
    starts, ends = words.starts, words.ends
    char_ranges = [
        (starts, ends),
        *((starts, np.minimum(starts + length, ends)) for length in PREFIX_LENGTHS),
        *((np.maximum(ends - length, starts), ends) for length in SUFFIX_LENGTHS),
    ]
    buckets = np.stack(
        [
            words.hashes_between(*char_range) & (NUM_BUCKETS - 1)
            for char_range in char_ranges
        ]
    ).view(np.int64)
    return buckets + NUM_BUCKETS * np.arange(len(char_ranges))[:, None]


def _compute_marginals(
    weights: np.ndarray, features: np.ndarray, is_text_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bias, cohesion = weights[-2:]
    return compute_chain_marginals(
        PRIOR_LOG_ODDS + bias + weights[features].sum(axis=0, dtype=float),
        cohesion,
        is_text_start,
    )


def _negative_log_likelihood(
    examples: pa.RecordBatch,
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Return the active weight indices and a gradient function (expected minus observed feature counts on toxic words)."""
    words = Tokens.words(examples["text"].to_pylist())
    is_text_start = words.opens_text()
    tags = words.touched_by(
        [
            [(span["start"], span["end"]) for span in text_spans]
            for text_spans in examples["spans"].to_pylist()
        ]
    )
    num_toxic_pairs = (tags & np.roll(tags, 1) & ~is_text_start).sum()
    active_indices, features = np.unique(
        _compute_feature_indices(words), return_inverse=True
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        marginals, pair_marginals = _compute_marginals(weights, features, is_text_start)
        residuals = marginals - tags
        feature_gradient = np.bincount(
            features.ravel(), np.tile(residuals, len(features)), len(active_indices)
        )
        return np.append(
            feature_gradient, [residuals.sum(), pair_marginals.sum() - num_toxic_pairs]
        )

    return np.append(active_indices, [BIAS_INDEX, COHESION_INDEX]), gradient
