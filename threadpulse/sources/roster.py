"""The set of expected shards for each topic.

A shard with no messages yet is indistinguishable from one that does not exist, so the shard set is never inferred from
partial input. The publisher stores it alongside its output, ingestion propagates it with every commit, and streaming
jobs wait for every shard in it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import product
from typing import Any

from pyspark.sql import DataFrame

from threadpulse.defaults import TOPIC_SHARDS
from threadpulse.sources.records import EVENT_SCHEMAS
from threadpulse.storage.location import Location

# A (topic name, shard number) pair.
Shard = tuple[str, int]
ShardSet = frozenset[Shard]

SHARD_SET_FILE = "_roster.json"


def to_shard_set(shards: Iterable[Iterable]) -> ShardSet:
    return frozenset(map(tuple, shards))


def build_uniform_shard_set(num_shards: int = TOPIC_SHARDS) -> ShardSet:
    """Return shards 0 to ``num_shards - 1`` for each of the three event topics."""
    return to_shard_set(product(EVENT_SCHEMAS, range(num_shards)))


def infer_shard_set(messages: DataFrame) -> ShardSet:
    """Return the distinct shards in ``messages``, which must be the complete input."""
    return to_shard_set(messages.select("topic", "shard").distinct().collect())


def write_shard_set(folder: Location, shard_set: ShardSet) -> None:
    (folder / SHARD_SET_FILE).write_json_once(sorted(shard_set))


def read_shard_set(folder: Location) -> ShardSet | None:
    file = folder / SHARD_SET_FILE
    return to_shard_set(file.read_json()) if file.exists() else None


def to_rows(mapping: Mapping[tuple, Any]) -> list[list]:
    """Flatten a mapping keyed by shards or other tuples into JSON-serializable rows."""
    return [[*key, value] for key, value in mapping.items()]


def from_rows(rows: Iterable[Iterable]) -> dict[tuple, Any]:
    return {tuple(key): value for *key, value in rows}
