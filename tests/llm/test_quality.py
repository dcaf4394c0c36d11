import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm.quality import (
    PSEUDO_COUNT,
    QualityModel,
    compute_text_statistics,
    filter_trusted_documents,
)
from curbcast.llm.tables import SCHEMAS
from curbcast.session import create_small_df
from tests.llm.corpus import documents, collect_sorted_values, prose


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["a ", "a", "é|", "😀", " ", "\n", "\r", "\x0b", "\xa0", "\x1c", "#"]
        ),
        max_size=40,
    )
)
def test_text_statistics_match_reference_implementation(parts):
    text = "".join(parts)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    assert compute_text_statistics(text) == (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(
            line in lines[:i] and bool(re.search(r"[^\x20\x09-\x0D]", line))
            for i, line in enumerate(lines)
        ),
        sum(
            any(
                trigrams.count(trigram) > 1
                for trigram in trigrams[max(i - 2, 0) : i + 1]
            )
            for i in range(len(words))
        ),
    )


def test_log_ratio_matches_unhashed_multinomial_models(spark):
    texts = ["a b, a", "b a!! A", "c"]
    tokens_by_doc = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
    ngrams_by_doc = [
        [*tokens, *zip(tokens, tokens[1:], strict=False)] for tokens in tokens_by_doc
    ]
    target_counts = Counter(ngrams_by_doc[0])
    raw_counts = Counter(sum(ngrams_by_doc, []))
    scale = target_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log(
                (target_counts[ngram] + PSEUDO_COUNT)
                / (raw_counts[ngram] * scale + PSEUDO_COUNT)
            )
            for ngram in ngrams
        )
        / len(ngrams)
        for ngrams in ngrams_by_doc
    ]
    corpus = documents(spark, texts)
    verdicts_df = QualityModel.fit(corpus, corpus.filter("doc_id = 0")).judge(corpus)
    assert collect_sorted_values(verdicts_df, "log_ratio") == pytest.approx(expected)


def test_rejects_unlabelled_low_quality_text_and_keeps_unlabelled_prose(spark):
    low_quality_texts = [prose(seed).replace(" ", " | ") for seed in range(200, 208)]
    low_quality_texts += [
        prose(seed).upper().replace(" ", "!! ") for seed in range(300, 308)
    ]
    corpus = documents(spark, [*map(prose, range(100)), *low_quality_texts])
    labels = [
        *((doc_id, 1, 0) for doc_id in range(40)),
        (0, 1, 0),
        (None, 1, 0),
        (100, None, 0),
        (101, 0, 0),
    ]
    trusted_df = filter_trusted_documents(
        corpus, create_small_df(spark, labels, SCHEMAS["labels"])
    )
    assert trusted_df.count() == 40
    assert (
        collect_sorted_values(
            QualityModel.fit(corpus, trusted_df).judge(corpus), "kept"
        )
        == [True] * 100 + [False] * 16
    )


def test_only_base_rules_apply_without_trusted_documents(spark):
    def make_words(count):
        return [f"w{i}" for i in range(count)]

    half_repeated = make_words(45) + make_words(15)
    over_half_repeated = make_words(44) + make_words(15)
    corpus = documents(
        spark,
        [
            None,
            *map(
                " ".join,
                [make_words(49), make_words(50), half_repeated, over_half_repeated],
            ),
        ],
    )
    verdicts_df = QualityModel.fit(corpus, corpus.limit(0)).judge(
        corpus, min_log_ratio=0.0
    )
    assert collect_sorted_values(verdicts_df, "kept") == [
        False,
        False,
        True,
        True,
        False,
    ]
