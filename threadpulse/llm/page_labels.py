"""Generate weak labels for unlabelled crawl URLs from hostnames and page content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    greatest,
    length,
    lit,
    regexp_replace,
    split,
)

from threadpulse.llm.expressions import url_host
from threadpulse.operators.relational import with_column_evaluated_once

# Hostname tokens that indicate adult content, advertising, gambling, drug sales or spam. Only whole tokens match.
UNWANTED_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# Matches scripts, styles, comments and tags. Unclosed scripts, styles and comments match to the end of the page.
MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"


def label_by_pages(
    pages: DataFrame,
    terms: Sequence[str] = UNWANTED_TERMS,
    min_letters: int = 200,
    min_letter_ratio: float = 0.6,
) -> DataFrame:
    """Return ``url`` and ``blocked`` for each row of ``pages`` (``url``, ``html``), as training data for a URL model.

    A URL is blocked if any hostname token is in ``terms``, or if its page is low quality: the visible text has fewer
    than ``min_letters`` letters, or letters make up less than ``min_letter_ratio`` of its non-whitespace characters.

    If ``html`` is null, the label is null unless the host is blocked. Pages are never truncated, duplicate rows are
    labelled individually, and other columns are ignored.
    """
    host_tokens = split(url_host(col("url")), "[^a-z]+")
    is_unwanted = arrays_overlap(
        host_tokens, lit(list(terms)).cast("array<string>")
    ).alias("is_unwanted")
    visible_chars = regexp_replace(
        regexp_replace(col("html").cast("string"), MARKUP_PATTERN, ""), r"(?U)\s+", ""
    )
    n_letters = length(regexp_replace("ink", r"[^\p{L}\p{M}]+", ""))
    is_low_quality = n_letters < greatest(
        lit(min_letters), min_letter_ratio * length("ink")
    )
    parsed_pages = with_column_evaluated_once(
        pages.select("url", "html", is_unwanted), "ink", visible_chars
    )
    return parsed_pages.select(
        "url", (col("is_unwanted") | is_low_quality).alias("blocked")
    )
