"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams."""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from curbcast.llm.frames import (
    count_buckets,
    sample_per_label,
    sum_over_partitions,
    with_text_columns,
)
from curbcast.llm.ftrl import FtrlOptimiser
from curbcast.llm.texts import (
    CodePointBuffer,
    lowercase_code_point,
    find_run_boundaries,
    iter_text_chunks,
)
from curbcast.session import materialize

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17
MAX_EXAMPLES_PER_LANGUAGE = 2000
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(1 / 16, 16, 129)
OPTIMISER = FtrlOptimiser(rate=1.0, damping=0.05, l1=0.02, l2=0.01)

_HASH_MULTIPLIER_32 = 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one `idf` value per n-gram bucket and `weights` of shape (buckets, languages)."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text: str = "text",
        language: str = "lang",
        max_examples_per_language: int = MAX_EXAMPLES_PER_LANGUAGE,
        optimiser: FtrlOptimiser = OPTIMISER,
    ) -> "LanguageModel":
        """Train on the documents that have a language label and contain at least one letter.

        Document frequencies are computed over all of these documents. The classifier uses at most
        `max_examples_per_language` distinct, untruncated texts per language, sampled by hash. Every fifth sampled
        text is held out from training and used to calibrate the temperature.
        """
        labelled_df = documents.select(
            make_valid_utf8(col(text).cast("string")).alias("text"),
            col(language).cast("string").alias("lang"),
        ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        sample_df = materialize(
            sample_per_label(labelled_df, "lang", "text", max_examples_per_language)
        )
        languages = tuple(
            sorted(row.lang for row in sample_df.select("lang").distinct().collect())
        )
        idf = _inverse_document_frequencies(labelled_df)

        is_holdout = col("rank") % CALIBRATION_STRIDE == 0
        loss = partial(_cross_entropy, languages, idf)
        weights = optimiser.fit(
            sample_df.filter(~is_holdout).select("text", "lang"),
            loss,
            (len(idf), len(languages)),
        )
        return cls(languages, idf, weights)._calibrated(sample_df.filter(is_holdout))

    def identify(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add the most likely language as `lang_pred` and its calibrated probability as `score`.

        Ties are broken by language sort order. Texts that are null or contain no letters get `und` and a score
        of 0, as does every text if the training set was empty.
        """
        return with_text_columns(
            documents, text, self._predict, "lang_pred string, score double"
        )

    def _predict(self, texts: list[str]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED_LANGUAGE, 0.0)] * len(texts)
        probabilities = np.exp(_log_softmax(self._logits(texts) / self.temperature))
        return [
            (
                (self.languages[row.argmax()], row.max())
                if any(map(str.isalpha, text))
                else (UNDETERMINED_LANGUAGE, 0.0)
            )
            for text, row in zip(texts, probabilities, strict=True)
        ]

    def _logits(self, texts: list[str]) -> np.ndarray:
        indptr, buckets, values = _tf_idf(texts, self.idf)
        return np.add.reduceat(
            values[:, None] * self.weights.take(buckets, axis=0), indptr[:-1]
        )

    def _calibrated(self, examples: DataFrame) -> "LanguageModel":
        """Return the model with the temperature that minimises log loss on the examples.

        As in Platt scaling, the targets are smoothed to allow for one unseen error. Otherwise a model that
        classifies every example correctly would become overconfident.
        """
        num_examples = examples.count()
        if num_examples == 0:
            return self
        smoothing = 1 / (num_examples + 2)

        def compute_losses(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            losses = np.zeros(len(TEMPERATURES))
            for batch in batches:
                logits = np.concatenate(
                    [self._logits(chunk) for chunk in iter_text_chunks(batch["text"])]
                )
                targets = (1 - smoothing) * _one_hot(
                    batch["lang"], self.languages
                ) + smoothing / len(self.languages)
                losses -= [
                    (targets * _log_softmax(logits / temperature)).sum()
                    for temperature in TEMPERATURES
                ]
            return losses

        best_index = sum_over_partitions(
            examples, compute_losses, TEMPERATURES.shape
        ).argmin()
        return replace(self, temperature=float(TEMPERATURES[best_index]))


def _normalise_character(character: str) -> int:
    return (
        lowercase_code_point(character)
        if unicodedata.category(character)[0] in "LM"
        else ord(" ")
    )


def _count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text, in CSR format: `(indptr, buckets, counts)`. Padding ensures no row is empty."""
    padding = MAX_NGRAM_LENGTH - 1
    buffer = CodePointBuffer(texts, padding)
    code_points = buffer.translated(_normalise_character, np.uint32)
    row_start_keys = np.arange(len(texts) + 1, dtype=np.uint32) << BUCKET_BITS
    key_prefixes = np.repeat(row_start_keys[:-1], np.diff(buffer.text_starts))
    hashes = np.zeros(len(key_prefixes), np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes + code_points[offset : offset + len(key_prefixes)]
        ) * _HASH_MULTIPLIER_32
        keys.append(key_prefixes | hashes >> (32 - BUCKET_BITS))
    sorted_keys = np.sort(np.concatenate(keys))
    run_bounds = find_run_boundaries(sorted_keys)
    unique_keys = sorted_keys[run_bounds[:-1]]
    return (
        np.searchsorted(unique_keys, row_start_keys),
        (unique_keys & (2**BUCKET_BITS - 1)).astype(np.int64),
        np.diff(run_bounds),
    )


def _inverse_document_frequencies(documents: DataFrame) -> np.ndarray:
    frequencies = count_buckets(
        documents, "text", lambda texts: _count_ngrams(texts)[1], 2**BUCKET_BITS
    )
    # Every text is padded with a space, so the maximum document frequency equals the number of texts.
    return 1 + np.log((1 + frequencies.max()) / (1 + frequencies))


def _tf_idf(
    texts: list[str], idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute L2-normalised TF-IDF vectors with sublinear term frequencies, in the CSR format of `_count_ngrams`."""
    indptr, buckets, counts = _count_ngrams(texts)
    values = (1 + np.log(counts)) * idf[buckets]
    norms = np.sqrt(np.add.reduceat(values**2, indptr[:-1]))
    return indptr, buckets, values / np.repeat(norms, np.diff(indptr))


def _cross_entropy(
    languages: tuple[str, ...], idf: np.ndarray, examples: pa.RecordBatch
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    indptr, buckets, values = _tf_idf(examples["text"].to_pylist(), idf)
    active_buckets, column_indices = np.unique(buckets, return_inverse=True)
    features = np.zeros((examples.num_rows, len(active_buckets)))
    features[
        np.repeat(np.arange(examples.num_rows), np.diff(indptr)), column_indices
    ] = values
    targets = _one_hot(examples["lang"], languages)
    return active_buckets, lambda weights: features.T @ (
        np.exp(_log_softmax(features @ weights)) - targets
    )


def _one_hot(labels: pa.Array, languages: tuple[str, ...]) -> np.ndarray:
    return np.eye(len(languages))[
        [languages.index(label) for label in labels.to_pylist()]
    ]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
