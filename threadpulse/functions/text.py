"""Tokenization and lexical diversity metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat,
    least,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    when,
    zip_with,
)

from threadpulse.defaults import MAX_DISTINCT_BIGRAMS

# Punctuation treated as a word delimiter, in addition to whitespace.
SEPARATORS = "?!.,;:"

_DELIMITER_CHARS = rf"\p{{IsWhite_Space}}{SEPARATORS}"


def words(text: Column) -> Column:
    """Tokenize text into lowercase words. Digits, symbols and apostrophes are removed without splitting a word."""
    cleaned = regexp_replace(text, rf"[^\p{{IsAlphabetic}}{_DELIMITER_CHARS}]+", "")
    normalized = regexp_replace(cleaned, rf"[{_DELIMITER_CHARS}&&[^ ]]", " ")
    return array_remove(split(lower(normalized), " "), "")


def word_bigrams(tokens: Column, skip_last: bool = True) -> Column:
    """Return the bigrams of an array of at least two tokens. The last bigram is excluded by default."""
    n_bigrams = size(tokens) - (2 if skip_last else 1)
    return zip_with(
        F.slice(tokens, 1, n_bigrams),
        F.slice(tokens, 2, n_bigrams),
        lambda left, right: concat(left, lit(" "), right),
    )


def count_distinct_bigrams(
    tokens: Column, n_distinct_words: Column, skip_last: bool = True
) -> Column:
    """Count distinct bigrams, capped at ``MAX_DISTINCT_BIGRAMS``.

    Every token but the last two starts a bigram, so a large vocabulary short-circuits to the cap without building any.
    """
    capped_count = least(
        size(array_distinct(word_bigrams(tokens, skip_last))), lit(MAX_DISTINCT_BIGRAMS)
    )
    return when(
        n_distinct_words >= MAX_DISTINCT_BIGRAMS + 2, MAX_DISTINCT_BIGRAMS
    ).otherwise(capped_count)
