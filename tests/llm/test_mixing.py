import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from curbcast.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    tempered_weights,
)
from curbcast.session import create_small_df
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def corpus(spark):
    """Create a corpus with four sources of 90,000, 10,000, 40,000 and 0 characters."""
    doc_specs = (
        [("hot", 10)] * 9000
        + [("small", 5)] * 2000
        + [(None, 20)] * 2000
        + [("blank", 0)] * 5
    )
    return documents(
        spark,
        ["x" * size for _, size in doc_specs],
        source=[source for source, _ in doc_specs],
    )


def count_characters_by_source(mixed_df):
    return dict(mixed_df.groupBy("source").agg(F.sum(length("text"))).collect())


def test_poisson_quantile_inverts_cdf_at_any_rate(spark):
    cases = [
        (rate, level)
        for rate in (1e-9, 0.3, 1.0, 7.5, 2000.0)
        for level in (1e-12, 0.3, 0.5, 0.99, 1 - 1e-8)
    ]
    quantile = poisson_quantile(col("rate"), col("level"))
    quantiles_df = create_small_df(spark, cases, "rate double, level double").select(
        quantile
    )
    for (rate, level), (count,) in zip(cases, quantiles_df.collect(), strict=True):
        pmf = (
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
            for k in range(3000)
        )
        assert count == sum(cdf <= level for cdf in accumulate(pmf))


def test_poisson_resampling_matches_target_source_weights(corpus):
    mixed_df = mix_sources(
        corpus, fixed_weights({"small": 1, None: 3, "blank": 9, "absent": 9}), epochs=2
    )
    assert count_characters_by_source(mixed_df) == pytest.approx(
        {"small": 70_000, None: 210_000}, rel=0.03
    )
    copies = mixed_df.filter("source = 'small'").select("doc_id", "copy").collect()
    copy_counts = Counter(row.doc_id for row in copies)
    assert sorted(copies) == [
        (doc_id, copy)
        for doc_id in sorted(copy_counts)
        for copy in range(copy_counts[doc_id])
    ]
    assert np.var(
        [copy_counts[doc_id] for doc_id in range(9000, 11_000)]
    ) == pytest.approx(7, rel=0.1)


def test_tempered_weights_are_proportional_to_square_root_of_source_size(corpus):
    expected = {"hot": 70_000, "small": 140_000 / 6, None: 140_000 / 3}
    assert count_characters_by_source(
        mix_sources(corpus, tempered_weights())
    ) == pytest.approx(expected, rel=0.06)


def test_global_shuffle_order_depends_on_seed_but_not_partitioning(corpus):
    baseline, repartitioned, reseeded = (
        mix_sources(df, tempered_weights(), seed=seed)
        .select("shuffle_key", "doc_id")
        .collect()
        for df, seed in [(corpus, 0), (corpus.repartition(3), 0), (corpus, 1)]
    )
    assert baseline == sorted(baseline) == repartitioned != reseeded
    assert (
        abs(np.corrcoef([row.doc_id for row in baseline], range(len(baseline)))[0, 1])
        < 0.03
    )


def test_empty_weights_yield_no_rows_and_negative_weights_raise(corpus):
    assert mix_sources(corpus, fixed_weights({})).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        fixed_weights({"hot": -1})
