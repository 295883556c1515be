"""Load text files into typed tables. Invalid lines never fail a load; they go to a ``quarantine`` table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, nullifzero

from threadpulse.defaults import BATCH_BYTES
from threadpulse.functions.time import created_ts, utc_day
from threadpulse.operators.graph import SocialGraph
from threadpulse.operators.relational import union
from threadpulse.session import run_concurrently
from threadpulse.sources import files
from threadpulse.sources.files import EDGE_PARENT_DATASETS, PRIMARY_KEYS, DataFolder
from threadpulse.sources.records import (
    EVENT_SCHEMAS,
    RECORD_SCHEMAS,
    decode_events,
    filter_valid,
)
from threadpulse.storage.location import Location, PathLike
from threadpulse.storage.scratch import materialize, scratch_scope
from threadpulse.storage.tables import BatchLog, VersionedTables

GRAPH_DATASETS = ("persons", "forums", "members", "knows")


def decode_and_materialize(
    lines: DataFrame, datasets: Iterable[str]
) -> dict[str, DataFrame]:
    """Decode and materialize each dataset, so that its valid and invalid lines come from a single pass."""
    datasets = list(datasets)

    def decode(dataset: str) -> DataFrame:
        decoded = files.decode_dataset(lines, dataset)
        # Edge lines can still be rejected later; other valid lines no longer need their raw text.
        if dataset not in EDGE_PARENT_DATASETS:
            decoded = decoded.withColumn("line", expr("nvl2(reason, line, NULL)"))
        return materialize(decoded)

    return dict(
        zip(
            datasets,
            run_concurrently(
                lines.sparkSession, *(partial(decode, name) for name in datasets)
            ),
        )
    )


def _select_valid_records(decoded: DataFrame) -> DataFrame:
    return filter_valid(decoded).drop("dataset", "line")


def load_event_log(
    spark: SparkSession,
    data_folder: PathLike,
    output_folder: PathLike,
    max_bytes: int = BATCH_BYTES,
) -> None:
    """Incrementally append new event files to ``posts``, ``comments`` and ``likes``, partitioned by day.

    A backlog is processed in batches of about ``max_bytes`` per dataset, and a restart replays at most one batch. Lines
    are decoded on read, so each is written twice: once for line numbering and once to its table. Spark's file source
    tracks loaded files in a checkpoint in the output folder. Input files must be immutable.
    """
    source = DataFolder(spark, data_folder)
    output = Location(spark, output_folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_by_day(dataset: str) -> None:
            df = (
                filter_valid(lines)
                .where(col("dataset") == dataset)
                .select("file_name", "line_no", *RECORD_SCHEMAS[dataset])
            )
            # Rebalancing keeps the file count per day low, and still splits a day that is too large for one task.
            by_day = df.withColumn("event_day", utc_day(created_ts())).hint(
                "rebalance", "event_day"
            )
            BatchLog(spark, output / dataset).append(by_day, batch_id, ["event_day"])

        def append_rejects() -> None:
            BatchLog(spark, output / "quarantine").append(
                source.quarantine([lines]).drop("line_id"), batch_id
            )

        with scratch_scope(spark):
            decoded = decode_events(batch_df, "dataset").withColumn(
                "line", expr("nvl2(reason, line, NULL)")
            )
            lines = files.filter_data_lines(files.number_lines(decoded), *EVENT_SCHEMAS)
            run_concurrently(
                spark,
                append_rejects,
                *(partial(append_by_day, dataset) for dataset in EVENT_SCHEMAS),
            )

    writer = source.new_files(EVENT_SCHEMAS, max_bytes).writeStream.foreachBatch(
        write_batch
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=(output / "_checkpoint").path
    ).awaitTermination()


def summarize_event_log(spark: SparkSession, output_folder: PathLike) -> DataFrame:
    """Summarize loaded lines by dataset and day, with quarantined lines grouped under ``rejected``."""
    output = Location(spark, output_folder)
    loaded = [
        BatchLog(spark, output / dataset)
        .read()
        .selectExpr(
            f"'{dataset}' AS dataset",
            "string(event_day)",
            "unix_seconds(created_at) AS ts",
            "person_id",
        )
        for dataset in EVENT_SCHEMAS
    ]
    rejected = (
        BatchLog(spark, output / "quarantine")
        .read()
        .selectExpr("dataset", "'rejected' AS event_day")
    )
    return (
        union([*loaded, rejected])
        .groupBy("dataset", "event_day")
        .agg(
            count("*").alias("n_lines"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            nullifzero(count_distinct("person_id")).alias("n_people"),
        )
    )


def load_first_records(
    lines: DataFrame, output_folder: PathLike, limit: int | None = None
) -> VersionedTables:
    """Load the first ``limit`` lines of each event dataset as a sample, valid or not; all lines if there is no limit."""
    sample_lines = materialize(
        files.get_first_records(files.filter_data_lines(lines, *EVENT_SCHEMAS), limit)
    )
    decoded = decode_and_materialize(sample_lines, EVENT_SCHEMAS)
    store = VersionedTables(lines.sparkSession, output_folder)
    quarantine = files.get_rejected_lines(decoded.values(), "record_no")
    store.replace(
        quarantine=quarantine,
        **{dataset: _select_valid_records(df) for dataset, df in decoded.items()},
    )
    return store


def load_social_graph(
    spark: SparkSession, data_folder: PathLike, output_folder: PathLike
) -> VersionedTables:
    """Merge the graph files into the tables ``persons``, ``forums``, ``members`` and ``knows``.

    The last valid line for each id is upserted. Edges are added if their left id exists in the merged tables.
    The four tables and this load's quarantine are committed atomically.
    """
    source = DataFolder(spark, data_folder)
    decoded = decode_and_materialize(source.lines(GRAPH_DATASETS), GRAPH_DATASETS)
    store = VersionedTables(spark, output_folder)
    tables = {}
    for dataset, parent in EDGE_PARENT_DATASETS.items():
        vertices = files.get_latest_valid_records(decoded[parent], parent).select(
            *RECORD_SCHEMAS[parent]
        )
        if store.exists():
            vertices = union(
                [
                    vertices,
                    store.read(parent).join(vertices, PRIMARY_KEYS[parent], "anti"),
                ]
            )
        decoded[dataset] = files.validate_left_ids(decoded[dataset], dataset, vertices)
        edges = filter_valid(decoded[dataset]).select(
            *files.get_edge_id_columns(dataset)
        )
        if store.exists():
            edges = union([edges, store.read(dataset)])
        tables.update({parent: vertices, dataset: edges.distinct()})
    store.replace(quarantine=source.quarantine(decoded.values()), **tables)
    return store


def read_social_graph(spark: SparkSession, folder: PathLike) -> SocialGraph:
    """Read the graph written by :func:`load_social_graph`. Its edges are already deduplicated and validated."""
    store = VersionedTables(spark, folder)
    return SocialGraph(
        store.read("persons").select("person_id"),
        store.read("members"),
        store.read("knows"),
    )


def summarize_social_graph(store: VersionedTables) -> DataFrame:
    """Return each loaded person with their friend and forum counts."""
    friend_counts = (
        store.read("knows").groupBy("person_id").agg(count("*").alias("n_friends"))
    )
    forum_counts = (
        store.read("members").groupBy("person_id").agg(count("*").alias("n_forums"))
    )
    people = store.read("persons").select("person_id", "first_name", "last_name")
    return (
        people.join(friend_counts, "person_id", "left")
        .join(forum_counts, "person_id", "left")
        .fillna(0)
    )
