import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit, unhex

from curbcast.llm.frames import sample_per_label, with_text_columns
from curbcast.llm.texts import (
    Tokens,
    is_word_character,
    lowercase_code_point,
    iter_text_chunks,
)


def plain_words(text):
    return "".join(
        chr(lowercase_code_point(char)) if is_word_character(char) else " "
        for char in text
    ).split()


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbéÉİ😀\x00 ,\n", max_size=30), max_size=5))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts):
    words_by_text = list(map(plain_words, texts))
    expected = [
        pair for words in words_by_text for pair in zip(words, words[1:], strict=False)
    ]
    tokens = Tokens.words(texts)
    hashes, start_indices = tokens.ngrams(2)
    assert (
        len(set(zip(hashes.tolist(), expected, strict=True)))
        == len(set(expected))
        == len(set(hashes.tolist()))
    )
    substrings = [
        texts[tokens.owners[start]][slice(*tokens.span(start, start + 1))]
        for start in start_indices
    ]
    assert [tuple(plain_words(substring)) for substring in substrings] == expected
    assert hashes.tolist() == [
        hash_value
        for text in texts
        for hash_value in Tokens.words([text]).ngrams(2)[0].tolist()
    ]


def test_converts_between_spans_and_token_masks():
    tokens = Tokens.words(["aa bb cc", "", "dd ee"])
    mask = tokens.touched_by([[(4, 7)], [(0, 5)], [(0, 3)]])
    assert mask.tolist() == [False, True, True, True, False]
    assert tokens.spans_of(mask) == [[(3, 8)], [], [(0, 2)]]


def test_chunking_preserves_all_texts_without_splitting_them():
    texts = ["a" * 300_000, None, *["b" * 999] * 400]
    chunks = list(iter_text_chunks(pa.array(texts)))
    assert len(chunks) > 3
    assert [text for chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]
    assert list(iter_text_chunks(pa.array([], pa.string()))) == []


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupted_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    decoded_df = with_text_columns(
        corrupted_df, "text", lambda texts: [(text,) for text in texts], "seen string"
    )
    assert decoded_df.select("seen").collect() == [("a�b",)]


def test_samples_are_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(3000).withColumn(
        "label", expr("CASE WHEN id < 3 THEN 'rare' WHEN id > 9 THEN 'hot' END")
    )
    first, second = (
        sorted(sample_per_label(input_df, "label", "id", 20).collect())
        for input_df in (df, df.coalesce(1))
    )
    assert first == second
    assert np.unique([row.label for row in first], return_counts=True)[1].tolist() == [
        20,
        3,
    ]


def test_samples_labels_that_contain_only_duplicate_keys(spark):
    df = spark.range(100_000).selectExpr("id % 10 AS label", "id % 10 AS key")
    assert sample_per_label(df, "label", "key", 2).count() == 10
