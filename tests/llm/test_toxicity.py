from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from curbcast.llm.chain import compute_chain_marginals
from curbcast.llm.pooling import Pooling
from curbcast.llm.tables import SCHEMAS
from curbcast.llm.toxicity import SPANS_SCHEMA, ToxicityTagger
from curbcast.llm.weak_labels import find_cue_words, derive_spans_from_labels
from curbcast.session import create_small_df
from tests.llm.corpus import documents, edited, collect_sorted_values, prose

# Made-up insults for the tests.
TOXIC_WORDS = ("grumblewort", "snérk", "blatherskite")


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_chain_marginals_match_brute_force(length):
    scores = np.random.default_rng(length).normal(0, 3, length)
    is_start = np.arange(length) % 4 == 0
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    tagged_pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * ~is_start
    potentials = np.exp(tag_sequences @ scores + 1.7 * tagged_pairs.sum(axis=1))
    token_marginals, pair_marginals = compute_chain_marginals(scores, 1.7, is_start)
    assert token_marginals == pytest.approx(
        potentials @ tag_sequences / potentials.sum()
    )
    assert pair_marginals == pytest.approx(potentials @ tagged_pairs / potentials.sum())


def test_marginals_are_numerically_stable_on_long_chains_with_extreme_scores():
    scores = np.random.default_rng(0).choice([-900.0, 900.0], 100_001)
    token_marginals, _ = compute_chain_marginals(
        scores, 5.0, np.arange(len(scores)) == 0
    )
    assert np.allclose(token_marginals, scores > 0)


def test_tagger_learns_spans_from_labelled_tokens(spark):
    examples = [(prose(seed), []) for seed in range(40)] + [
        ("snérk", None),
        (None, [{"start": None, "end": 3}]),
    ]
    for seed in range(40, 60):
        start = len(prose(seed, 20)) + 1
        examples.append(
            (
                f"{prose(seed, 20)} utter grumblewort {prose(-seed)}",
                [{"start": start, "end": start + 17}],
            )
        )
    tagger = ToxicityTagger.fit(
        create_small_df(spark, examples, f"text string, spans {SPANS_SCHEMA}")
    )
    long_text = prose(99, 60_000)
    tagged_df = tagger.tag(
        documents(
            spark,
            [
                "😀 ko, UTTER Grumblewort! ri",
                long_text,
                f"{long_text} utter grumblewort",
                None,
                "",
            ],
        )
    )
    assert collect_sorted_values(tagged_df, "spans") == [
        [(6, 23)],
        [],
        [(len(long_text) + 1, len(long_text) + 18)],
        [],
        [],
    ]
    assert collect_sorted_values(tagged_df, "predicted") == [1, 0, 1, 0, 0]
    assert collect_sorted_values(tagged_df, "score")[3:] == [0, 0]


def test_tagger_trained_on_document_labels_generalizes_to_held_out_documents(spark):
    is_toxic = [seed % 5 == 0 for seed in range(300)]
    texts = [
        (
            edited(prose(seed), seed % 80, TOXIC_WORDS[seed % 3])
            if is_toxic[seed]
            else prose(seed)
        )
        for seed in range(300)
    ]
    labels = [
        *((doc_id, 1, int(is_toxic[doc_id])) for doc_id in range(200)),
        (0, 1, 1),
        (None, 1, 1),
        (201, 1, None),
    ]
    corpus = documents(spark, texts)
    examples_df = derive_spans_from_labels(
        corpus, create_small_df(spark, labels, SCHEMAS["labels"])
    )
    assert (
        collect_sorted_values(ToxicityTagger.fit(examples_df).tag(corpus), "predicted")[
            200:
        ]
        == is_toxic[200:]
    )


def test_cue_words_exclude_rare_words_from_heavily_duplicated_toxic_text(spark):
    neutral_words = " ".join(f"bystander{i}" for i in range(40))
    near_duplicates = [(f"{neutral_words} snérk copy{i}", 1) for i in range(100)]
    other_rows = [(f"{prose(seed)} snérk", 1) for seed in range(30)] + [
        (prose(seed), 0) for seed in range(30, 300)
    ]
    assert find_cue_words(
        create_small_df(spark, near_duplicates + other_rows, "text string, toxic int")
    ) == ["snérk"]


def compute_pooled_scores(spark, examples, features):
    """Fit pooling on the examples, then score each text from its highest, second-highest and mean marginal."""
    train_df = create_small_df(
        spark, examples, "highest double, mean double, toxic boolean"
    )
    pooling = Pooling.fit(train_df, *map(col, train_df.columns))
    features_df = create_small_df(
        spark, features, "highest double, second double, mean double"
    )
    return [
        score
        for (score,) in features_df.select(
            pooling.score(*map(col, features_df.columns))
        ).collect()
    ]


def test_single_detection_depends_on_training_labels_and_two_detections_are_always_toxic(
    spark,
):
    base_examples = [(0.001, 0.0001, False)] * 500 + [(0.95, 0.03, True)] * 60
    features = [(0.9, 0.0, 0.001), (0.9, 0.0, 0.05), (0.9, 0.8, 1e-6), (0.0, 0.0, 0.0)]
    lenient, strict = (
        compute_pooled_scores(
            spark, base_examples + [(0.9, 0.002, toxic)] * 20, features
        )
        for toxic in (False, True)
    )
    assert [score >= 0.5 for score in lenient] == [False, True, True, False]
    assert [score >= 0.5 for score in strict] == [True, True, True, False]


@pytest.mark.parametrize("examples", [[], [(0.9, 0.1, False)]])
def test_score_falls_back_to_highest_marginal_when_a_class_is_missing(spark, examples):
    assert compute_pooled_scores(
        spark, examples, [(0.3, 0.1, 0.2), (1.0, 0.0, 1.0)]
    ) == pytest.approx([0.3, 1.0])
