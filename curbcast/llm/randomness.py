"""Statistical tests of whether a token was drawn at random from the alphabet of its encoding."""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets of common encodings, smallest first. Each is a tuple of character classes, ordered by digit value.
ENCODINGS = {
    "decimal": (digits,),
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
}
_URL_SAFE_TO_STANDARD_BASE64 = str.maketrans("-_", "+/")


def assess_randomness(token: str) -> tuple[str, float]:
    """Return the encoding of a token of base64 characters and the p-value for the hypothesis that it is random.

    The encoding is the smallest one that covers all the token's characters. A letters-only token is far more
    likely to be a word than base32 or base36 with no digits, so it is tested as base62. The p-values are combined
    with Simes' method, which allows for correlation between the tests.
    """
    token = token.translate(_URL_SAFE_TO_STANDARD_BASE64)
    candidates = (
        name
        for name, char_classes in ENCODINGS.items()
        if not token.strip("".join(char_classes))
    )
    encoding = "base62" if token.isalpha() else next(candidates)
    values = list(map("".join(ENCODINGS[encoding]).index, token))
    midpoint = sum(map(len, ENCODINGS[encoding])) / 2
    p_values = [
        *uniformity_tests(token, ENCODINGS[encoding]),
        runs_test([value >= midpoint for value in values]),
        serial_correlation_test(values),
    ]
    return encoding, min(
        p_value * len(p_values) / rank
        for rank, p_value in enumerate(sorted(p_values), 1)
    )


def uniformity_tests(token: str, char_classes: tuple[str, ...]) -> list[float]:
    """Return chi-squared p-values for uniformity within the character classes and, if there are several, between them.

    In a single statistic, the many sparse cells of a short token would mask the absence of an entire class.
    """
    char_counts = Counter(token)
    alphabet_size = sum(map(len, char_classes))
    chi2_between = chi2_within = dof = 0
    for char_class in char_classes:
        counts = [char_counts[char] for char in char_class]
        observed = sum(counts)
        expected = len(token) * len(char_class) / alphabet_size
        chi2_between += (observed - expected) ** 2 / expected
        if observed:
            chi2_within += (
                sum(count**2 for count in counts) * len(char_class) / observed
                - observed
            )
            dof += len(char_class) - 1
    statistics = [(chi2_within, dof), (chi2_between, len(char_classes) - 1)]
    return [chi_squared_p_value(statistic, dof) for statistic, dof in statistics if dof]


def runs_test(bits: list[bool]) -> float:
    """Return the two-sided p-value for the number of runs, assuming each bit starts a new run with probability 0.5."""
    transitions = sum(left != right for left, right in pairwise(bits))
    num_pairs = len(bits) - 1
    return _two_sided_normal_p_value(
        (2 * transitions - num_pairs) / math.sqrt(num_pairs)
    )


def serial_correlation_test(values: list[int]) -> float:
    """Return the two-sided p-value for the circular lag-1 autocorrelation, or 0 if all values are equal."""
    count, total = len(values), sum(values)
    scaled_variance = count * sum(value**2 for value in values) - total**2
    if scaled_variance == 0:
        return 0.0
    correlation = (
        count * sum(left * right for left, right in pairwise([*values, values[0]]))
        - total**2
    ) / scaled_variance
    std_dev = math.sqrt(count * (count - 3) / (count + 1)) / (count - 1)
    return _two_sided_normal_p_value((correlation + 1 / (count - 1)) / std_dev)


def chi_squared_p_value(statistic: float, dof: int) -> float:
    """Return the upper-tail probability, using the finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    shapes = (k / 2 for k in range(dof % 2, dof, 2))
    series = sum(
        math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        for shape in shapes
    )
    return min(series + (math.erfc(math.sqrt(half)) if dof % 2 else 0), 1.0)


def _two_sided_normal_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
