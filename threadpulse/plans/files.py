"""Queries over archived text files. Queries that run a file-based job first restore the archive to a data folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from threadpulse.functions.time import created_ts
from threadpulse.jobs import loading, publishing, reports
from threadpulse.operators import activity
from threadpulse.operators.graph import adjacency_lists
from threadpulse.operators.relational import union
from threadpulse.sources import files, topics
from threadpulse.sources.records import (
    EVENT_SCHEMAS,
    RECORD_SCHEMAS,
    TABLE_SCHEMAS,
    filter_valid,
)
from threadpulse.sources.replay import restore_data_folder
from threadpulse.sources.tables import Tables
from threadpulse.storage.location import Location, PathLike
from threadpulse.storage.scratch import new_scratch_folder
from threadpulse.storage.tables import VersionedTables

TRIAL_RECORDS = 300


def _read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("file_lines")


def _restore_to_scratch_folder(
    spark: SparkSession, folder: str, datasets: Iterable[str]
) -> Location:
    return restore_data_folder(
        _read_archive(spark, folder), datasets, new_scratch_folder(spark)
    )


def _read_files(spark: SparkSession, folder: str, *datasets: str) -> DataFrame:
    return files.DataFolder(
        spark, _restore_to_scratch_folder(spark, folder, datasets)
    ).lines(datasets)


def _load_deduplicated_table(
    spark: SparkSession, folder: str, dataset: str, *extra_columns: str
) -> DataFrame:
    decoded_df = files.decode_dataset(_read_files(spark, folder, dataset), dataset)
    columns = [
        created_ts().alias("created_ts") if name == "created_at" else name
        for name in RECORD_SCHEMAS[dataset]
    ]
    return files.get_latest_valid_records(decoded_df, dataset).select(
        *columns, *extra_columns
    )


def _run_task(spark: SparkSession, folder: str, task: str) -> VersionedTables:
    data_folder = _restore_to_scratch_folder(spark, folder, reports.TASK_DATASETS[task])
    return reports.run_task(spark, data_folder, task, new_scratch_folder(spark))


def decode_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid record for each person."""
    return _load_deduplicated_table(spark, folder, "persons")


def decode_forums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid record for each forum, with the forum's valid line count."""
    return _load_deduplicated_table(spark, folder, "forums", "n_lines")


def decode_places(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid record for each place."""
    return _load_deduplicated_table(spark, folder, "places")


def decode_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the membership and friendship edges whose source vertex exists, with the line count for each."""
    lines_df = _read_files(spark, folder, *loading.GRAPH_DATASETS)
    edges_df = union(
        filter_valid(files.decode_edges(lines_df, dataset))
        .select("dataset", *files.get_edge_id_columns(dataset))
        .toDF("dataset", "left_id", "right_id")
        for dataset in files.EDGE_PARENT_DATASETS
    )
    return edges_df.groupBy(*edges_df.columns).agg(count("*").alias("n_lines"))


def table_file_rejects(
    spark: SparkSession, folder: str, output_folder: PathLike | None = None
) -> DataFrame:
    """Quarantine the invalid lines of the five table datasets, and return them with the rejection reason."""
    lines_df = _read_archive(spark, folder)
    decoded_dfs = [
        (
            files.decode_edges(lines_df, dataset)
            if dataset in files.EDGE_PARENT_DATASETS
            else files.decode_dataset(lines_df, dataset)
        )
        for dataset in TABLE_SCHEMAS
    ]
    store = VersionedTables(spark, output_folder or new_scratch_folder(spark))
    store.replace(quarantine=files.get_rejected_lines(decoded_dfs))
    return store.read("quarantine").drop("line")


def load_first_records(
    spark: SparkSession, folder: str, limit: int | None = TRIAL_RECORDS
) -> DataFrame:
    """Trial-load the first lines of each event dataset, and return their record numbers and, if valid, event times."""
    store = loading.load_first_records(
        _read_archive(spark, folder), new_scratch_folder(spark), limit
    )
    event_dfs = [
        store.read(name).withColumns({"dataset": lit(name), "ts": created_ts()})
        for name in EVENT_SCHEMAS
    ]
    return union([*event_dfs, store.read("quarantine")]).select(
        "line_id", "dataset", "record_no", "ts"
    )


def load_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the event files into a typed log partitioned by day, and summarize the loaded and rejected lines."""
    output_folder = new_scratch_folder(spark)
    loading.load_event_log(
        spark, _restore_to_scratch_folder(spark, folder, EVENT_SCHEMAS), output_folder
    )
    return loading.summarize_event_log(spark, output_folder)


def load_social_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Load the graph files into keyed tables, and return each person's friend and forum counts."""
    data_folder = _restore_to_scratch_folder(spark, folder, loading.GRAPH_DATASETS)
    return loading.summarize_social_graph(
        loading.load_social_graph(spark, data_folder, new_scratch_folder(spark))
    )


def publish_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the event files to sharded topics, and return every message and watermark."""
    output_folder = new_scratch_folder(spark)
    publishing.publish_topics(
        spark, _restore_to_scratch_folder(spark, folder, EVENT_SCHEMAS), output_folder
    )
    return publishing.read_published_messages(spark, output_folder).selectExpr(
        "topic",
        "shard",
        "string(payload) AS payload",
        "is_mark",
        "unix_seconds(arrived_at) AS ts",
    )


def replay_to_broker(spark: SparkSession, folder: str) -> DataFrame:
    """Send the event files to a file-based mock broker, and read every record back as a consumer would."""
    output_folder = new_scratch_folder(spark)
    publishing.send_records(
        spark, _restore_to_scratch_folder(spark, folder, EVENT_SCHEMAS), output_folder
    )
    return topics.classify_messages(
        topics.from_kafka(publishing.read_sent_records(spark, output_folder), "key")
    ).selectExpr(
        "topic",
        "bigint(string(key)) AS record_no",
        "shard",
        "string(payload) AS payload",
        "unix_seconds(arrived_at) AS record_ts",
        "outcome",
    )


def sent_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Send the event files to a mock broker, and return the sent key ranges used to resume an interrupted send."""
    output_folder = new_scratch_folder(spark)
    publishing.send_records(
        spark, _restore_to_scratch_folder(spark, folder, EVENT_SCHEMAS), output_folder
    )
    return publishing.Outbox(spark, output_folder).sent_ranges()


def post_stats_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both statistics reports from the raw event files in one batch run."""
    store = _run_task(spark, folder, "post-stats")
    return activity.union_reports(
        counts=store.read("counts"), engaged=store.read("engaged")
    )


def who_to_follow_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly recommendations for the default tracked users from the raw files in one batch run."""
    return _run_task(spark, folder, "who-to-follow").read("recommendations")


def unusual_activity_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each 12-hour report's point count, center count and flagged authors from the raw post files."""
    store = _run_task(spark, folder, "unusual-activity")
    models_df = store.read("models").selectExpr(
        "report_ts", "n_points", "bigint(size(centers)) AS n_centers"
    )
    flagged_df = union(
        [
            store.read("suspects").select("report_ts", "person_id"),
            models_df.select("report_ts"),
        ]
    )
    return models_df.join(
        adjacency_lists(flagged_df, "report_ts", "person_id", "suspects", "n"),
        "report_ts",
    ).drop("n")
