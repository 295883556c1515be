"""Backfill helpers that replay archived tables to jobs in their original input format."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    create_map,
    format_string,
    lit,
    row_number,
    shiftright,
    struct,
    unix_micros,
    unix_seconds,
)

from threadpulse.operators.relational import union
from threadpulse.session import run_concurrently
from threadpulse.sources.deliveries import Deliveries
from threadpulse.sources.files import (
    ORIGINS_TABLE,
    SECTIONS,
    filter_data_lines,
    get_section,
)
from threadpulse.sources.records import RECORD_SCHEMAS
from threadpulse.sources.tables import EVENT_TABLES, Tables
from threadpulse.storage.location import Location, PathLike
from threadpulse.storage.scratch import create_literal_df

# Each restored file covers 2 ** 18 consecutive line IDs, so that files can be written in parallel.
FILE_ID_BITS = 18

# Consumers parse these columns, so even small deliveries are split into several files for parallelism.
PARSED_COLUMNS = {"post_events": "content", "topic_messages": "payload"}

Result = TypeVar("Result")


def _compute_range_bounds(
    dfs: Iterable[DataFrame], range_col: Column, num_ranges: int
) -> list[int]:
    low, high = (
        union(df.select(range_col.alias("at")) for df in dfs)
        .agg(F.min("at"), F.max("at"))
        .first()
    )
    low, high = low or 0, high or 0
    return [low + (high + 1 - low) * i // num_ranges for i in range(num_ranges + 1)]


def build_range_filters(
    dfs: Iterable[DataFrame], range_col: Column, num_ranges: int
) -> list[Column]:
    """Build filters that split the DataFrames into ascending, equal-width ranges of the integer ``range_col``."""
    return [
        range_col.between(start, stop - 1)
        for start, stop in pairwise(_compute_range_bounds(dfs, range_col, num_ranges))
    ]


def deliver_archive(
    archive: Tables, writer: Deliveries, event_types: Iterable[str], num_deliveries: int
) -> Iterator[int]:
    """Commit archived events in ``num_deliveries`` equal-width arrival time ranges, marking each range as complete.
    Yields each delivery ID after its commit."""
    table_names = {event_type: EVENT_TABLES[event_type] for event_type in event_types}
    event_dfs = {
        event_type: (
            archive.read_spread(name) if name in PARSED_COLUMNS else archive.read(name)
        )
        for event_type, name in table_names.items()
    }
    bounds = _compute_range_bounds(
        map(archive.read, table_names.values()),
        unix_seconds("arrived_at"),
        num_deliveries,
    )
    for delivery_id, (start, stop) in enumerate(pairwise(bounds)):
        arrival_filter = f"arrived_at >= timestamp_seconds({start}) AND arrived_at < timestamp_seconds({stop})"
        writer.deliver(
            delivery_id,
            {
                event_type: df.where(arrival_filter)
                for event_type, df in event_dfs.items()
            },
            stop,
        )
        yield delivery_id


def replay(
    archive: Tables,
    feed: Tables,
    table_names: Sequence[str],
    consume: Callable[[bool], Result],
    num_deliveries: int = 2,
    columns: Collection[str] | None = None,
) -> Result:
    """Copy archived tables to a stream's input folder in arrival order, split into ``num_deliveries`` deliveries.

    ``consume`` is called after each delivery, with True for the last one, and its final result is returned. If it
    reads only some ``columns``, pass them to avoid copying the rest.
    """

    def deliver_table(name: str, arrival_filter: Column) -> None:
        df = archive.read(name)
        selected_columns = [
            column for column in df.columns if columns is None or column in columns
        ]
        if PARSED_COLUMNS.get(name) in selected_columns:
            df = archive.read_spread(name)
        df.where(arrival_filter).select(*selected_columns).write.mode("append").parquet(
            feed.location(name).path
        )

    arrival_filters = build_range_filters(
        map(archive.read, table_names), unix_micros("arrived_at"), num_deliveries
    )
    for delivery_number, arrival_filter in enumerate(arrival_filters, 1):
        run_concurrently(
            archive.spark,
            *(partial(deliver_table, name, arrival_filter) for name in table_names),
        )
        result = consume(delivery_number == num_deliveries)
    return result


def restore_data_folder(
    lines: DataFrame, datasets: Iterable[str], path: PathLike
) -> Location:
    """Write archived lines to a new data folder in their original order. Every file starts with a header.

    Output is split into files of bounded size, so a table mapping each line to its original file and line number is
    written too.
    """
    spark, datasets = lines.sparkSession, list(datasets)
    folder = Location(spark, path)
    # The offset makes partition names sort correctly for negative IDs too.
    part_col = format_string(
        "%015d", shiftright("line_id", FILE_ID_BITS) + (1 << (63 - FILE_ID_BITS))
    )
    data_lines = filter_data_lines(lines, *datasets).withColumn("part", part_col)
    records = data_lines.select("dataset", "part", "line_id", "line")
    restored_line_no = 1 + row_number().over(
        Window.partitionBy("dataset", "part").orderBy("line_id")
    ).cast("bigint")
    origin = struct("line_id", "file_name", "line_no")
    origins = data_lines.select(
        "dataset", "part", restored_line_no.alias("place"), origin.alias("origin")
    )
    default_parts = create_literal_df(
        spark, [(name, 0) for name in datasets], "dataset string, line_id bigint"
    )
    header_map = create_map(
        *(
            lit(text)
            for name in datasets
            for text in (name, "|".join(RECORD_SCHEMAS[name]))
        )
    )
    headers = (
        union(
            [
                records.select("dataset", "part"),
                default_parts.select("dataset", part_col.alias("part")),
            ]
        )
        .distinct()
        .withColumn("line", header_map[col("dataset")])
    )
    staging = folder / "_unpacked"
    writer = (
        union([headers, records])
        .repartition("dataset", "part")
        .sortWithinPartitions("dataset", "part", asc_nulls_first("line_id"))
        .drop("line_id")
        .write.partitionBy("dataset", "part")
        .option("lineSep", "\r\n")
    )
    run_concurrently(
        spark,
        lambda: writer.text(staging.path),
        lambda: (folder / ORIGINS_TABLE).write_table(origins),
    )
    section_folders = {
        section: (folder / section).make_folder() for section in SECTIONS
    }
    for name in datasets:
        (staging / f"dataset={name}").rename(section_folders[get_section(name)] / name)
    return folder
