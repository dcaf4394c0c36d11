"""Quality filtering: two heuristic rules, then a likelihood ratio between trusted text and the raw corpus."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbcast.llm.frames import count_buckets, with_text_columns
from curbcast.llm.texts import Tokens
from curbcast.operators.lookup import lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_NGRAM_LENGTH = 3
SYMBOLS = b"#*$%&|<>"

NGRAM_LENGTHS = (1, 2)
NUM_BUCKETS = 2**16
PSEUDO_COUNT = 2.0
# Reject a text if its n-grams are, by geometric mean, about 40% less likely in trusted text than in the corpus.
MIN_LOG_RATIO = -0.5

_QUALITY_STATS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, log_ratio double"


@dataclass(frozen=True)
class QualityModel:
    """Quality model storing log(P(bucket | trusted) / P(bucket | corpus)) for hashed unigrams and bigrams.

    N-grams preserve case and punctuation, which are strong signals of low-quality text.
    """

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        trusted: DataFrame,
        text: str = "text",
        num_buckets: int = NUM_BUCKETS,
    ) -> "QualityModel":
        """Fit on all n-grams in both DataFrames. Counts are pre-aggregated per task, so only totals are shuffled.

        Both multinomials get the same smoothing, determined by the smaller dataset. If either DataFrame has no
        text, all log ratios are 0 and the model rejects nothing.
        """
        bucket_counts = [
            count_buckets(
                df, text, lambda texts: _hash_ngrams(texts, num_buckets)[0], num_buckets
            )
            for df in (trusted, corpus)
        ]
        min_total = min(counts.sum() for counts in bucket_counts)
        trusted_counts, corpus_counts = (
            counts * min_total / max(counts.sum(), 1) + PSEUDO_COUNT
            for counts in bucket_counts
        )
        return cls(np.log(trusted_counts / corpus_counts))

    def judge(
        self,
        documents: DataFrame,
        text: str = "text",
        min_log_ratio: float = MIN_LOG_RATIO,
    ) -> DataFrame:
        """Add the `compute_text_statistics` counts, the mean `log_ratio` per n-gram, `base_failed` and `kept`.

        A text fails the base rules if it has fewer than 50 words or over half of its words are in repeated
        trigrams. Otherwise it is kept if its log ratio is at least `min_log_ratio`. Null or blank texts get zero
        counts and a log ratio of 0, and fail the base rules.
        """
        stats_df = with_text_columns(
            documents, text, self._measure, _QUALITY_STATS_SCHEMA
        )
        word_count = col("n_words")
        base_failed = (word_count < MIN_WORDS) | (
            100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
        )
        return stats_df.withColumns(
            {
                "base_failed": base_failed,
                "kept": ~base_failed & (col("log_ratio") >= min_log_ratio),
            }
        )

    def _measure(self, texts: list[str]) -> list[tuple]:
        buckets, text_indices = _hash_ngrams(texts, len(self.log_ratios))
        totals = np.bincount(text_indices, self.log_ratios[buckets], len(texts))
        means = totals / np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
        return [
            (*compute_text_statistics(text), mean)
            for text, mean in zip(texts, means.tolist(), strict=True)
        ]


def filter_trusted_documents(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the documents that have a label with `quality` equal to 1. Null keys and null labels never match."""
    return lookup_join(
        documents,
        labels.filter(col("quality") == 1).select(key).distinct(),
        [key],
        spread_by=[key],
    )


def compute_text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Return `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` for a text.

    Words are split on ASCII whitespace. A duplicate line is a non-blank line identical to an earlier one. A word
    counts as repeated if it is part of a trigram that occurs more than once in the text.
    """
    encoded = text.encode()
    words = encoded.split()
    whitespace_count = len(encoded) - sum(map(len, words))
    symbol_count = len(encoded) - len(encoded.translate(None, SYMBOLS))
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - whitespace_count,
        symbol_count,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(words[offset:] for offset in range(REPEAT_NGRAM_LENGTH)), strict=False)
    )
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return len(
        {
            start + offset
            for start in repeat_starts
            for offset in range(REPEAT_NGRAM_LENGTH)
        }
    )


def _hash_ngrams(texts: list[str], num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every n-gram."""
    tokens = Tokens.words_and_signs(texts)
    hashes, start_indices = map(
        np.concatenate, zip(*map(tokens.ngrams, NGRAM_LENGTHS), strict=True)
    )
    return (hashes % num_buckets).view(np.int64), tokens.owners[start_indices]
