"""Field parsers for pipe-delimited lines. Each returns null for invalid input and never raises."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    timestamp_seconds,
    transform,
    unix_date,
    when,
)

from threadpulse.functions.time import DAY

# Values allowed by the input formats.
MAX_ID = 4294967295
BROWSERS = ("Chrome", "Firefox", "Internet Explorer", "Opera", "Safari")
GENDERS = ("male", "female")
PLACE_TYPES = ("continent", "country", "city")

_DATE = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC_3339 = rf"{_DATE}T{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def free_text(text: Column) -> Column:
    return nullif(text, lit(""))


def identifier(text: Column) -> Column:
    """Parse an unsigned 32-bit ID from ASCII digits with an optional leading plus sign."""
    number = text.try_cast("bigint")
    return when(_full_match(text, r"\+?\d+") & (number <= MAX_ID), number)


def identifier_list(text: Column) -> Column:
    """Parse an ID list such as ``[4, 17]``, preserving order and duplicates. An empty field yields an empty array."""
    stripped = regexp_replace(
        text, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z|[\[\]]", ""
    )
    ids = transform(split(stripped, ", "), identifier)
    return when(text == "", array().cast("array<bigint>")).when(
        forall(ids, isnotnull), ids
    )


def calendar_date(text: Column) -> Column:
    return when(_full_match(text, _DATE), text.try_cast("date"))


def instant(text: Column) -> Column:
    """Parse an RFC 3339 timestamp with a time zone, truncated to whole seconds.

    The UTC offset is applied arithmetically because the format allows offsets that Java's time zones reject.
    """

    def parse_two_digits(position: int) -> Column:
        return substring(text, position, 2).try_cast("bigint")

    epoch_days = unix_date(substring(text, 1, 10).try_cast("date")).cast("bigint")
    seconds_of_day = (
        parse_two_digits(12) * 3600 + parse_two_digits(15) * 60 + parse_two_digits(18)
    )
    abs_offset = parse_two_digits(-5) * 3600 + parse_two_digits(-2) * 60
    utc_offset = (
        when(text.endswith("Z"), 0)
        .when(substring(text, -6, 1) == "+", abs_offset)
        .otherwise(-abs_offset)
    )
    return when(
        _full_match(text, _RFC_3339),
        timestamp_seconds(epoch_days * DAY + seconds_of_day - utc_offset),
    )


def ipv4_address(text: Column) -> Column:
    return when(_full_match(text, rf"{_OCTET}(?:\.{_OCTET}){{3}}"), text)


def one_of(allowed_values: tuple[str, ...]) -> Callable[[Column], Column]:
    return lambda text: when(text.isin(*allowed_values), text)


def split_unquoted(line: Column) -> Column:
    """Split on every ``|``, treating quotes as literal characters."""
    return split(line, r"\|")


def split_quoted(line: Column) -> Column:
    """Split on ``|`` outside double quotes and unescape doubled quotes. Return null for an unterminated quote.

    An opening quote is only recognized at the start of a field; text after the closing quote is kept.
    """
    quoted_pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"')
        )
        return when(
            field.startswith('"'),
            concat(unescaped, regexp_extract(field, quoted_pattern, 2)),
        ).otherwise(field)

    field_pattern = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^|]*+'
    fields = regexp_extract_all(
        concat(line, lit("|")), lit(rf"\G({field_pattern})\|"), 1
    )
    is_well_formed = _full_match(line, rf"{field_pattern}(?:\|{field_pattern})*+")
    return when(~line.contains('"'), split_unquoted(line)).when(
        is_well_formed, transform(fields, unquote)
    )
