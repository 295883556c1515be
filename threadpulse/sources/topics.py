"""Raw topic messages: ``msg_id`` (ascending within a shard), ``topic``, ``shard``, ``arrived_at``, ``payload``.

A payload is either one UTF-8 event line or a watermark, ``Watermark|<epoch seconds>``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
    substring_index,
    unix_micros,
    unix_seconds,
    when,
)

from threadpulse.defaults import MAX_DELAY
from threadpulse.functions.time import created_ts
from threadpulse.operators.clocks import MESSAGE_BLOCK_BITS
from threadpulse.operators.relational import with_preceding_max, union, anti_join_keys
from threadpulse.sources.records import (
    EVENT_SCHEMAS,
    decode,
    decode_events,
    filter_valid,
)
from threadpulse.sources.roster import from_rows, to_rows
from threadpulse.sources.tables import EVENT_TABLES
from threadpulse.storage.scratch import create_literal_df, materialize_with_metrics

WATERMARK_PREFIX = "Watermark"
ENVELOPE_COLUMNS = ("msg_id", "topic", "shard", "arrived_at")
EVENT_TYPES = {"posts": "post", "comments": "comment", "likes": "like"}

# Spark's Kafka sink cannot set a record's timestamp, so it is sent in a header, in epoch microseconds. A second header
# holds the send ID. Record keys are unique within a send.
TIME_HEADER = "arrived_at"
SEND_HEADER = "send"

RECORD_NO_EXPR = "try_cast(string(key) AS bigint)"

# The highest key read so far for each (send ID, topic, shard).
LatestKeys = Mapping[tuple[str, str, int], int]


def _build_header_expr(name: str) -> str:
    return f"string(get(filter(headers, header -> header.key = '{name}'), 0).value)"


def from_kafka(records: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert Kafka source records to messages. Replayed records keep their original arrival time."""
    arrived_at = f"coalesce(timestamp_micros(try_cast({_build_header_expr(TIME_HEADER)} AS bigint)), timestamp) AS arrived_at"
    return records.selectExpr(
        "offset AS msg_id",
        "topic",
        "partition AS shard",
        arrived_at,
        "value AS payload",
        *extra_exprs,
    )


def to_kafka(messages: DataFrame, send_id: str | None = None) -> DataFrame:
    """Convert messages to Kafka sink records, keyed by ``msg_id`` and routed to their topic and shard."""
    headers = {
        TIME_HEADER: unix_micros("arrived_at").cast("string"),
        **({SEND_HEADER: lit(send_id)} if send_id else {}),
    }
    entries = (
        struct(lit(name).alias("key"), text.cast("binary").alias("value"))
        for name, text in headers.items()
    )
    return messages.withColumn("headers", array(*entries)).selectExpr(
        "topic",
        "shard AS partition",
        "binary(string(msg_id)) AS key",
        "payload AS value",
        "arrived_at AS timestamp",
        "headers",
    )


def drop_resent_records(
    records: DataFrame, latest_keys: LatestKeys
) -> tuple[DataFrame, LatestKeys]:
    """Deduplicate records from resumed or retried sends, and return them with the updated ``latest_keys``.

    A send's keys increase within each shard, so a record is a duplicate if an equal or higher key precedes it. This
    requires one maximum per shard instead of a set of all keys, and only keys and offsets are shuffled. Records without
    a send ID are never dropped.
    """
    group_cols = ["send", "topic", "partition"]
    keys = records.selectExpr(
        f"{_build_header_expr(SEND_HEADER)} AS send",
        *group_cols[1:],
        "offset",
        f"{RECORD_NO_EXPR} AS number",
    ).dropna()
    batch_max_keys = from_rows(keys.groupBy(*group_cols).agg(F.max("number")).collect())
    if not batch_max_keys:
        return records, latest_keys
    schema = "send string, topic string, partition int, number bigint"
    previous_keys = create_literal_df(
        records.sparkSession, to_rows(latest_keys), schema
    ).withColumn("offset", lit(-1))
    keys_with_max = with_preceding_max(
        union([keys, previous_keys]),
        "seen",
        col("number"),
        keys=group_cols,
        order=col("offset"),
        block_bits=MESSAGE_BLOCK_BITS,
    )
    duplicates, metrics = materialize_with_metrics(
        keys_with_max.where("number <= seen")[[*group_cols[1:], "offset"]],
        count=count("*"),
    )
    deduplicated = (
        anti_join_keys(records, duplicates, *duplicates.columns)
        if metrics["count"]
        else records
    )
    return deduplicated, {
        **latest_keys,
        **{
            group: max(key, latest_keys.get(group, key))
            for group, key in batch_max_keys.items()
        },
    }


def event_type() -> Column:
    """Map a message's ``topic`` to its event type, or to null for an unknown topic."""
    return coalesce(
        *(when(col("topic") == topic, name) for topic, name in EVENT_TYPES.items())
    )


def format_watermark(ts: Column) -> Column:
    return concat(lit(f"{WATERMARK_PREFIX}|"), ts.cast("string"))


def _preparse_messages(messages: DataFrame) -> DataFrame:
    """Add ``line`` (the payload as text), ``mark_ts`` (a watermark's value) and ``fault`` (any validation error
    detected before the fields are parsed)."""
    line = col("line")
    is_valid_utf8 = F.is_valid_utf8(line)
    has_watermark_prefix = substring_index(line, "|", 1) == WATERMARK_PREFIX
    digits = regexp_extract(line, rf"\A{WATERMARK_PREFIX}\|(\d{{1,18}})(?:\||\z)", 1)
    error_reason = (
        when(line.isNull(), "null_payload")
        .when(~is_valid_utf8, "encoding")
        .when(has_watermark_prefix, when(isnull("mark_ts"), "mark"))
        .when(~col("topic").isin(*EVENT_SCHEMAS), "topic")
    )
    return (
        messages.withColumn("line", col("payload").cast("string"))
        .withColumn(
            "mark_ts",
            when(has_watermark_prefix & is_valid_utf8, digits.try_cast("bigint")),
        )
        .withColumn("fault", error_reason)
    )


def extract_watermarks(messages: DataFrame) -> DataFrame:
    return (
        _preparse_messages(messages)
        .where("mark_ts IS NOT NULL")
        .select(*ENVELOPE_COLUMNS, "mark_ts")
    )


def decode_valid_events(messages: DataFrame, topic: str) -> DataFrame:
    """Return the valid events of one topic, with their envelope columns and typed fields."""
    lines = _preparse_messages(messages.where(col("topic") == topic)).where(
        "fault IS NULL AND mark_ts IS NULL"
    )
    return filter_valid(decode(lines.select(*ENVELOPE_COLUMNS, "line"), topic)).drop(
        "line"
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add each message's ``outcome`` and the related columns, in a single pass over all topics.

    A ``mark`` has a ``mark_ts`` and a ``rejected`` message has a ``reason``. An event has its typed fields, and is
    ``late`` if it arrived more than ``MAX_DELAY`` whole seconds after its creation, or ``loaded`` otherwise.
    """
    lines = _preparse_messages(messages).withColumn(
        "line", expr("IF(fault IS NULL AND mark_ts IS NULL, line, NULL)")
    )
    outcome = (
        when(isnotnull("mark_ts"), "mark")
        .when(isnotnull("reason"), "rejected")
        .when(unix_seconds("arrived_at") - created_ts() > MAX_DELAY, "late")
        .otherwise("loaded")
    )
    decoded = decode_events(lines, "topic").withColumn(
        "reason", expr("nvl2(line, reason, fault)")
    )
    return decoded.withColumn("outcome", outcome).drop("line", "fault")


def clear_parsed_payloads(classified: DataFrame) -> DataFrame:
    """Set ``payload`` to null except for rejected messages, which still need it."""
    return classified.withColumn("payload", expr("nvl2(reason, payload, NULL)"))


def rejected(classified: DataFrame) -> DataFrame:
    """Return messages that are neither valid events nor watermarks, with their raw payload and rejection reason."""
    return classified.where("outcome = 'rejected'").select(
        *ENVELOPE_COLUMNS, "payload", "reason"
    )


def select_decoded_fields(events: DataFrame) -> DataFrame:
    """Keep only the envelope columns and typed fields of classified events."""
    return events.drop("payload", "mark_ts", "reason", "outcome", "file")


def split_events_by_table(events: DataFrame) -> dict[str, DataFrame]:
    """Split classified events by target table, selecting the envelope columns and that table's fields."""
    return {
        EVENT_TABLES[name]: events.where(col("topic") == topic).select(
            *ENVELOPE_COLUMNS, *EVENT_SCHEMAS[topic]
        )
        for topic, name in EVENT_TYPES.items()
    }
