"""Tests for the randomness checks used in secret scanning. All credentials are synthetic."""

import hashlib
import random
import re

import pytest
from curbcast.llm.randomness import (
    ENCODINGS,
    chi_squared_p_value,
    assess_randomness,
    runs_test,
    serial_correlation_test,
)


def make_random_string(encoding, length, seed=0):
    return "".join(random.Random(seed).choices("".join(ENCODINGS[encoding]), k=length))


@pytest.mark.parametrize(
    ("statistic", "degrees"), [(3.841, 1), (5.991, 2), (24.996, 15), (79.082, 60)]
)
def test_chi_squared_p_value_at_five_percent_critical_values(statistic, degrees):
    assert chi_squared_p_value(statistic, degrees) == pytest.approx(0.05, abs=1e-4)


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_tokens_have_nearly_uniform_p_values(encoding):
    assert assess_randomness(make_random_string(encoding, 400))[0] == encoding
    p_values = [
        assess_randomness(make_random_string(encoding, 40, seed))[1]
        for seed in range(5000)
    ]
    for alpha in (0.001, 0.05, 0.2):
        assert sum(p_value < alpha for p_value in p_values) / 5000 == pytest.approx(
            alpha, abs=0.01, rel=0.4
        )


def test_runs_and_serial_correlation_detect_non_random_order():
    assert runs_test([True, False] * 15) < 1e-6 > runs_test([True] * 20 + [False] * 20)
    assert serial_correlation_test(list(range(40))) < 1e-6
