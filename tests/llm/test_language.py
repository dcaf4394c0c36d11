import numpy as np
import pytest

from curbcast.llm import ftrl
from curbcast.llm.language import LanguageModel
from tests.llm.corpus import SYLLABLES, documents, collect_sorted_values, prose


def make_labelled_documents(spark, seeds, num_words, wrong_every=None):
    languages = [list(SYLLABLES)[seed % 3] for seed in seeds]
    texts = [
        prose(seed, num_words, language)
        for seed, language in zip(seeds, languages, strict=True)
    ]
    if wrong_every:
        languages[::wrong_every] = [
            list(SYLLABLES)[(seed + 1) % 3] for seed in seeds[::wrong_every]
        ]
    return documents(spark, texts, lang=languages)


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ftrl, "ROWS_PER_SHARD", 30)
        return LanguageModel.fit(
            make_labelled_documents(spark, range(150), 40), max_examples_per_language=40
        )


def test_sparse_model_identifies_unseen_short_texts(spark, model):
    predictions_df = model.identify(
        make_labelled_documents(spark, range(1000, 1090), 8)
    )
    assert collect_sorted_values(predictions_df, "lang_pred") == collect_sorted_values(
        predictions_df, "lang"
    )
    num_seen_buckets = (model.idf < model.idf.max()).sum()
    assert (
        0
        < np.count_nonzero(model.weights)
        < 0.9 * num_seen_buckets * len(model.languages)
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    long_text = prose(1, 30, "north") + " 123" * 50_000 + " " + prose(2, 3000, "east")
    predictions_df = model.identify(
        documents(
            spark, [None, "", "12 -- 😀 ́", prose(3, 9, "south").upper(), long_text]
        )
    )
    assert collect_sorted_values(predictions_df, "lang_pred") == [
        "und",
        "und",
        "und",
        "south",
        "east",
    ]
    assert collect_sorted_values(predictions_df, "score")[:3] == [0, 0, 0]


def test_calibrated_confidence_matches_accuracy_on_noisy_labels(spark):
    model = LanguageModel.fit(
        make_labelled_documents(spark, range(600), 40, wrong_every=4)
    )
    predictions_df = model.identify(
        make_labelled_documents(spark, range(1000, 1300), 40, wrong_every=4)
    )
    confidence, accuracy = predictions_df.selectExpr(
        "avg(score)", "avg(int(lang = lang_pred))"
    ).first()
    assert confidence == pytest.approx(accuracy, abs=0.1)


@pytest.mark.parametrize(
    ("language", "expected"), [(None, ("und", 0.0)), ("only", ("only", 1.0))]
)
def test_fit_handles_zero_or_one_language(spark, language, expected):
    corpus = documents(spark, ["some text"], lang=[language])
    assert LanguageModel.fit(corpus).identify(corpus).select(
        "lang_pred", "score"
    ).collect() == [expected]
