"""Typed input tables, stored in a folder with one Parquet file or directory ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators.graph import SocialGraph
from threadpulse.operators.history import EventHistory
from threadpulse.storage.location import Location, PathLike

SCHEMAS = {
    "post_events": (
        "msg_id bigint, post_id bigint, person_id bigint, created_at timestamp, image_file string, "
        "location_ip string, browser_used string, lang string, content string, tags array<bigint>, "
        "forum_id bigint, place_id bigint, arrived_at timestamp"
    ),
    "comment_events": (
        "msg_id bigint, comment_id bigint, person_id bigint, created_at timestamp, location_ip string, "
        "browser_used string, content string, reply_to_post_id bigint, reply_to_comment_id bigint, "
        "place_id bigint, arrived_at timestamp"
    ),
    "like_events": "person_id bigint, post_id bigint, created_at timestamp, arrived_at timestamp",
    "persons": (
        "line_id bigint, person_id bigint, first_name string, last_name string, gender string, birthday date, "
        "created_at timestamp, location_ip string, browser_used string"
    ),
    "forums": "line_id bigint, forum_id bigint, title string, created_at timestamp",
    "forum_members": "forum_id bigint, person_id bigint, joined_at timestamp",
    "person_knows": "person_id bigint, friend_id bigint",
    "places": "place_id bigint, place_name string, url string, place_type string",
    "watchlist": "person_id bigint",
    "file_lines": "line_id bigint, dataset string, file_name string, line_no bigint, line string",
    "topic_messages": "msg_id bigint, topic string, shard int, arrived_at timestamp, payload binary",
}

# Table name for each event type.
EVENT_TABLES = {
    "post": "post_events",
    "comment": "comment_events",
    "like": "like_events",
}

# Minimum amount of compressed text that justifies a separate parsing task.
TEXT_BYTES_PER_TASK = 200_000


class Tables:
    """Reads the tables in a folder, in batch or as streams, always with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: PathLike):
        self.spark = spark
        self.folder = Location(spark, folder)

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name).path)

    def read_spread(self, name: str) -> DataFrame:
        """Read a table for text-heavy processing, repartitioning it if it has too few splits to use most cores."""
        df = self.read(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = df.rdd.getNumPartitions()
        if num_partitions * 2 > num_cores:
            return df
        target_partitions = min(
            num_cores, self.location(name).size() // TEXT_BYTES_PER_TASK
        )
        return (
            df.repartition(target_partitions)
            if target_partitions > num_partitions
            else df
        )

    def stream(
        self,
        name: str,
        max_files: int | None = None,
        max_bytes: int | None = None,
        schema: str | None = None,
    ) -> DataFrame:
        """Stream a table's files, oldest first, up to ``max_files`` or ``max_bytes`` per micro-batch."""
        table = self.location(name)
        if not table.exists():
            raise FileNotFoundError(f"there is no table {table}")
        reader = self.spark.readStream.schema(schema or SCHEMAS[name]).option(
            "recursiveFileLookup", True
        )
        for option, limit in (
            ("maxFilesPerTrigger", max_files),
            ("maxBytesPerTrigger", max_bytes),
        ):
            reader = reader if limit is None else reader.option(option, limit)
        # Spark can only stream a single file if its path is a glob pattern.
        return reader.parquet(
            (table if table.is_folder() else self.folder / f"{{{name}}}.parquet").path
        )

    def history(self) -> EventHistory:
        return EventHistory(*(self.read(name) for name in EVENT_TABLES.values()))

    def graph(self) -> SocialGraph:
        return SocialGraph.of(
            *(
                self.read(name)
                for name in ("persons", "forums", "forum_members", "person_knows")
            )
        )
