"""Schemas for the eight pipe-delimited datasets, and decoders that parse their lines into typed rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    is_valid_utf8,
    isnull,
    size,
    struct,
    when,
)

from threadpulse.functions import fields
from threadpulse.operators.relational import with_column_evaluated_once

Parser = Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """Parsing rule for one field. A line is invalid if a required field fails to parse."""

    parse: Parser
    required: bool = True


ID = Field(fields.identifier)
OPTIONAL_ID = Field(fields.identifier, required=False)
ID_LIST = Field(fields.identifier_list)
TEXT = Field(fields.free_text, required=False)
TIME = Field(fields.instant)
DATE = Field(fields.calendar_date)
IP_ADDRESS = Field(fields.ipv4_address)
BROWSER = Field(fields.one_of(fields.BROWSERS))
GENDER = Field(fields.one_of(fields.GENDERS))
PLACE_TYPE = Field(fields.one_of(fields.PLACE_TYPES))

# Event lines do not support quoting, and extra trailing fields are ignored.
EVENT_SCHEMAS: Mapping[str, Mapping[str, Field]] = {
    "posts": {
        "post_id": ID,
        "person_id": ID,
        "created_at": TIME,
        "image_file": TEXT,
        "location_ip": IP_ADDRESS,
        "browser_used": TEXT,
        "lang": TEXT,
        "content": TEXT,
        "tags": ID_LIST,
        "forum_id": ID,
        "place_id": ID,
    },
    "comments": {
        "comment_id": ID,
        "person_id": ID,
        "created_at": TIME,
        "location_ip": IP_ADDRESS,
        "browser_used": BROWSER,
        "content": TEXT,
        "reply_to_post_id": OPTIONAL_ID,
        "reply_to_comment_id": OPTIONAL_ID,
        "place_id": ID,
    },
    "likes": {"person_id": ID, "post_id": ID, "created_at": TIME},
}

# Table lines may contain quoted fields and must match the schema's field count exactly.
TABLE_SCHEMAS: Mapping[str, Mapping[str, Field]] = {
    "persons": {
        "person_id": ID,
        "first_name": TEXT,
        "last_name": TEXT,
        "gender": GENDER,
        "birthday": DATE,
        "created_at": TIME,
        "location_ip": IP_ADDRESS,
        "browser_used": BROWSER,
    },
    "forums": {"forum_id": ID, "title": TEXT, "created_at": TIME},
    "members": {"forum_id": ID, "person_id": ID, "joined_at": TEXT},
    "knows": {"person_id": ID, "friend_id": ID},
    "places": {
        "place_id": ID,
        "place_name": TEXT,
        "url": TEXT,
        "place_type": PLACE_TYPE,
    },
}

RECORD_SCHEMAS = {**EVENT_SCHEMAS, **TABLE_SCHEMAS}


@cache
def _build_decoder(dataset: str) -> tuple[Column, Column, Column]:
    """Build the expressions that split ``line`` into ``_parts``, parse them into a record, and validate the record."""
    schema = RECORD_SCHEMAS[dataset]
    line, parts = col("line"), col("_parts")
    reason = when(~is_valid_utf8(line), "encoding")
    if dataset in EVENT_SCHEMAS:
        split = fields.split_unquoted(line)
        reason = reason.when(size(parts) < len(schema), "too_few_fields")
    else:
        split = fields.split_quoted(line)
        reason = reason.when(~size(parts).eqNullSafe(len(schema)), "field_count")
    for name, field in schema.items():
        if field.required:
            reason = reason.when(isnull(name), name)
    values = [
        field.parse(get(parts, index)).alias(name)
        for index, (name, field) in enumerate(schema.items())
    ]
    return split, struct(*values), reason


def _apply_decoder(
    df: DataFrame, split: Column, record: Column, reason: Column
) -> DataFrame:
    parsed_df = with_column_evaluated_once(
        with_column_evaluated_once(df, "_parts", split), "_record", record
    ).select("*", "_record.*")
    return parsed_df.withColumn("reason", reason).drop("_parts", "_record")


def decode(df: DataFrame, dataset: str) -> DataFrame:
    """Parse the ``line`` column into typed columns and add a rejection ``reason``, which is null for valid lines.

    The reason is ``encoding``, ``too_few_fields`` (events), ``field_count`` (tables), or the name of the
    first invalid field. Malformed lines never raise an error.
    """
    return _apply_decoder(df, *_build_decoder(dataset))


@cache
def _build_event_decoder(kind: str) -> tuple[Column, Column]:
    """Like :func:`_build_decoder`, but for lines of any event dataset. Fields shared by schemas are parsed once."""
    parts = col("_parts")
    positions: dict[str, dict[Field, list[Column]]] = {}
    for dataset, schema in EVENT_SCHEMAS.items():
        for index, (name, field) in enumerate(schema.items()):
            positions.setdefault(name, {}).setdefault(field, []).append(
                when(col(kind) == dataset, index)
            )
    values = [
        coalesce(
            *(
                field.parse(get(parts, coalesce(*indices)))
                for field, indices in field_indices.items()
            )
        ).alias(name)
        for name, field_indices in positions.items()
    ]
    reasons = [
        when(col(kind) == dataset, _build_decoder(dataset)[2])
        for dataset in EVENT_SCHEMAS
    ]
    return struct(*values), coalesce(*reasons)


def decode_events(df: DataFrame, kind: str) -> DataFrame:
    """Like :func:`decode`, but for all event datasets in one pass. ``kind`` names the column with the dataset name.

    Fields that are not in a line's schema are null.
    """
    record, reason = _build_event_decoder(kind)
    return _apply_decoder(df, fields.split_unquoted(col("line")), record, reason)


def filter_valid(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where("reason IS NULL").drop("reason")


def invalid(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where("reason IS NOT NULL")
