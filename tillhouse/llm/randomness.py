"""Statistical tests for whether a token looks like text-encoded random bytes.

Each test returns a p-value: the probability that a random token of the same length and alphabet
would look at least this structured. Words, identifiers, paths and counters get very small p-values;
keys do not.

The general tests detect any kind of structure but need long tokens. An additional test targets the
character class transitions typical of identifiers, and also works on short tokens.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Approximate transition probabilities in identifiers and words (row: current class, column: next
# class). The character classes are uppercase letters, lowercase letters, digits and separators.
_CHAR_CLASSES = ascii_uppercase, ascii_lowercase, digits, "+/-_"
_CHAR_CLASS_TRANSITIONS = (
    (0.33, 0.60, 0.02, 0.05),
    (0.10, 0.84, 0.01, 0.05),
    (0.20, 0.10, 0.55, 0.15),
    (0.25, 0.60, 0.10, 0.05),
)
# The phonetic classes are vowels, then common, less common and rare consonants.
_PHONETIC_CLASSES = "aeiou", "cdlnrst", "bfghmpvy", "jkqwxz"
_PHONETIC_TRANSITIONS = (
    (0.13, 0.64, 0.19, 0.04),
    (0.52, 0.34, 0.12, 0.02),
    (0.54, 0.34, 0.11, 0.01),
    (0.52, 0.31, 0.15, 0.02),
)


def _identifier_transition_probability(symbol: str, next_symbol: str) -> float:
    def get_class_index(character: str, classes: Sequence[str]) -> int:
        return next((i for i, members in enumerate(classes) if character in members), 1)

    char_class = get_class_index(next_symbol, _CHAR_CLASSES)
    probability = _CHAR_CLASS_TRANSITIONS[get_class_index(symbol, _CHAR_CLASSES)][
        char_class
    ]
    if not next_symbol.isalpha():
        return probability / len(_CHAR_CLASSES[char_class])
    phonetic_class = get_class_index(next_symbol.lower(), _PHONETIC_CLASSES)
    return (
        probability
        * _PHONETIC_TRANSITIONS[get_class_index(symbol.lower(), _PHONETIC_CLASSES)][
            phonetic_class
        ]
        / len(_PHONETIC_CLASSES[phonetic_class])
    )


@dataclass(frozen=True)
class Encoding:
    """An encoding's alphabet, ordered by symbol value and grouped by character class."""

    name: str
    groups: tuple[str, ...]
    needs_digit: bool = False

    @cached_property
    def values(self) -> dict[str, int]:
        return {symbol: value for value, symbol in enumerate("".join(self.groups))}

    @cached_property
    def name_scores(self) -> np.ndarray:
        """Matrix of bigram scores, where higher means more typical of an identifier.

        Standardized so that their sum over a random token has mean 0 and variance 1 per bigram.
        """
        scores = np.log(
            [
                [_identifier_transition_probability(a, b) for b in self.values]
                for a in self.values
            ]
        )
        scores -= scores.mean()
        autocovariance = np.mean(scores.mean(axis=0) * scores.mean(axis=1))
        return scores / math.sqrt(scores.var() + 2 * autocovariance)


# Smallest alphabet first. base32 and base36 require a digit, or any single-case word would match.
ENCODINGS = (
    Encoding("hex", (digits, "abcdef")),
    Encoding("hex", (digits, "ABCDEF")),
    Encoding("base32", (ascii_uppercase, "234567"), needs_digit=True),
    Encoding("base36", (digits, ascii_uppercase), needs_digit=True),
    Encoding("base36", (digits, ascii_lowercase), needs_digit=True),
    Encoding("base62", (ascii_uppercase, ascii_lowercase, digits)),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits, "+/")),
    Encoding("base64url", (ascii_uppercase, ascii_lowercase, digits, "-_")),
)


def infer_encoding(token: str) -> Encoding | None:
    """Return the encoding with the smallest alphabet that matches the token, or None."""
    symbols = set(token)
    has_digit = not symbols.isdisjoint(digits)
    for encoding in ENCODINGS:
        if (
            has_digit or not encoding.needs_digit
        ) and symbols <= encoding.values.keys():
            return encoding
    return None


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Compute the chi-squared survival function (upper tail probability) as a finite series."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = (dof % 2 / 2 + i for i in range(dof // 2))
    terms = (
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(sum(terms) + dof % 2 * math.erfc(math.sqrt(half)), 1.0)


def uniformity_tests(token: str, encoding: Encoding) -> tuple[float, float]:
    """Return chi-squared p-values for uniform symbol frequencies between and within groups.

    A short token has too few samples to test 64 individual symbols, but enough to compare groups
    such as digits and letters.
    """
    counts = Counter(token)
    chi2_between = 0.0
    chi2_within = 0.0
    dof = 0
    for group in encoding.groups:
        observed = [count for symbol, count in counts.items() if symbol in group]
        total = sum(observed)
        expected = len(token) * len(group) / len(encoding.values)
        chi2_between += (total - expected) ** 2 / expected
        if total:
            chi2_within += (
                len(group) * sum(count * count for count in observed) / total - total
            )
            dof += len(group) - 1
    return chi_squared_tail(chi2_between, len(encoding.groups) - 1), chi_squared_tail(
        chi2_within, dof
    )


def runs_test(values: Sequence[int], n_symbols: int) -> float:
    """Test that adjacent symbols switch between the alphabet's two halves with probability 0.5."""
    n_switches = sum(
        a != b for a, b in pairwise(2 * value >= n_symbols for value in values)
    )
    n_pairs = len(values) - 1
    return chi_squared_tail((2 * n_switches - n_pairs) ** 2 / n_pairs, 1)


def serial_correlation_test(values: Sequence[int]) -> float:
    """Test for lag-1 autocorrelation between symbol values."""
    length = len(values)
    mean = sum(values) / len(values)
    centered = [value - mean for value in values]
    sum_of_squares = sum(value * value for value in centered)
    if not sum_of_squares:
        return 0.0
    correlation = sum(a * b for a, b in pairwise(centered)) / sum_of_squares
    return chi_squared_tail(length * (correlation + 1 / length) ** 2, 1)


def class_serial_test(values: Sequence[int], encoding: Encoding) -> float:
    """Test for identifier patterns: same-case runs, vowels alternating with common consonants."""
    total_score = encoding.name_scores[values[:-1], values[1:]].sum()
    return math.erfc(total_score / math.sqrt(2 * (len(values) - 1))) / 2


def randomness_p_value(token: str, encoding: Encoding) -> float:
    """Combine the general tests by Fisher's method, then add `class_serial_test` by Tippett's."""
    values = [encoding.values[symbol] for symbol in token]
    p_values = [
        *uniformity_tests(token, encoding),
        runs_test(values, len(encoding.values)),
        serial_correlation_test(values),
    ]
    if not min(p_values):
        return 0.0
    fisher_p_value = chi_squared_tail(
        -2 * sum(map(math.log, p_values)), 2 * len(p_values)
    )
    min_p_value = min(fisher_p_value, class_serial_test(values, encoding))
    return min_p_value * (2 - min_p_value)


def benjamini_hochberg_cutoff(
    counts: Mapping[float, int], false_discovery_rate: float
) -> float:
    """Return the Benjamini-Hochberg cutoff for a histogram of p-values."""
    total = sum(counts.values())
    cumulative_count = 0
    cutoff = 0.0
    for p_value in sorted(counts):
        cumulative_count += counts[p_value]
        if p_value <= false_discovery_rate * cumulative_count / total:
            cutoff = p_value
    return cutoff
