"""Column expressions shared by several operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    exp,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    translate,
    when,
)

# Captures the host (after the first "://", up to "/", "?" or "#") and the path (up to "?" or "#").
URL_PATTERN = "://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which gives the same result much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url.cast("string"), lit("")), URL_PATTERN, group)


def url_host(url: Column) -> Column:
    """Return the host with A-Z lowercased, or an empty string if the URL is null or has no ``://``."""
    return ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Return the path without query or fragment, or an empty string if the URL is null or has no ``://``."""
    return _url_part(url, 2)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
