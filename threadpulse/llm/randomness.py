"""Statistical tests of whether a short string is uniformly random over its encoding's alphabet."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import cache
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets used to encode keys, ordered from smallest to largest.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}


def infer_encoding(value: str) -> str | None:
    """Return the encoding with the smallest alphabet that contains every character, or None if there is none.

    Letter-only strings are treated as base62: a single-case key almost always contains a digit, unlike a word.
    """
    if value.isascii() and value.isalpha():
        return "base62"
    characters = set(value)
    return next(
        (name for name, alphabet in ENCODINGS.items() if characters.issubset(alphabet)),
        None,
    )


def _chi_squared_tail(statistic: float, dof: int) -> float:
    """Compute the chi-squared survival function for ``dof`` degrees of freedom using its finite series."""
    half = max(statistic, 1e-12) / 2
    powers = (k / 2 for k in range(dof % 2, dof, 2))
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(half)))


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def uniformity_test(observed: Counter, bin_sizes: Counter) -> float:
    """Return the p-value of Pearson's chi-squared test that ``observed`` counts are proportional to ``bin_sizes``."""
    n, total = observed.total(), bin_sizes.total()
    statistic = (
        sum(
            count**2 * total / (n * bin_sizes[bin_key])
            for bin_key, count in observed.items()
        )
        - n
    )
    return (
        _chi_squared_tail(statistic, len(bin_sizes) - 1) if len(bin_sizes) > 1 else 1.0
    )


def runs_test(values: Sequence[int], base: int) -> float:
    """Return the p-value of a runs test on the alphabet's two halves; random strings switch with probability 0.5."""
    n_pairs = len(values) - 1
    n_transitions = sum((2 * a < base) != (2 * b < base) for a, b in pairwise(values))
    return _two_sided(max(abs(2 * n_transitions - n_pairs) - 1, 0) / math.sqrt(n_pairs))


def serial_test(values: Sequence[int]) -> float:
    """Return the p-value for the circular lag-1 autocorrelation of the symbols."""
    n = len(values)
    mean = sum(values) / n
    centered = [value - mean for value in values]
    sum_of_squares = sum(value * value for value in centered)
    if not sum_of_squares:
        return 0.0
    correlation = (
        sum(a * b for a, b in pairwise([centered[-1], *centered])) / sum_of_squares
    )
    return _two_sided((correlation + 1 / (n - 1)) * (n - 1) / math.sqrt(n - 2))


def _character_class(character: str) -> tuple[bool, ...]:
    return (
        character.isdigit(),
        character.isupper(),
        character in "aeiouAEIOU",
        character.isalnum(),
    )


@cache
def _alphabet_bin_sizes(alphabet: str) -> tuple[Counter, Counter]:
    return Counter(alphabet), Counter(map(_character_class, alphabet))


def randomness_p_value(value: str, encoding: str) -> float:
    """Combine the p-values of all tests with Simes's method. A small result suggests ``value`` is not random.

    Uniformity is tested on both symbols and character classes (digits, vowels, uppercase, ...), because the symbol
    counts of a short string are too sparse to detect an ordinary word.
    """
    alphabet = ENCODINGS[encoding]
    indices = [alphabet.index(character) for character in value]
    symbol_sizes, class_sizes = _alphabet_bin_sizes(alphabet)
    p_values = [
        uniformity_test(Counter(value), symbol_sizes),
        uniformity_test(Counter(map(_character_class, value)), class_sizes),
        runs_test(indices, len(alphabet)),
        serial_test(indices),
    ]
    return min(p * len(p_values) / rank for rank, p in enumerate(sorted(p_values), 1))
