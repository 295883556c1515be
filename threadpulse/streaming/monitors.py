"""Monitors that fit in a single streaming plan. Each call resumes from its checkpoint and processes available data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_seconds, window

from threadpulse.defaults import MAX_DELAY, TICK_SECONDS
from threadpulse.functions.time import created_ts, is_late
from threadpulse.operators import outliers, richness
from threadpulse.operators.relational import union
from threadpulse.session import run_concurrently
from threadpulse.sources.tables import EVENT_TABLES, Tables
from threadpulse.storage.location import Location, PathLike

# The start of the year 9999, in epoch seconds.
END_OF_TIME = 253_370_764_800


def append_available(
    stream_df: DataFrame, table_path: PathLike, checkpoint_path: PathLike
) -> DataFrame:
    """Append all available rows to a Parquet table and return the table. The file sink writes each row exactly once."""
    writer = stream_df.writeStream.format("parquet").option(
        "checkpointLocation", str(checkpoint_path)
    )
    writer.trigger(availableNow=True).start(str(table_path)).awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(str(table_path))


def capture_late_events(
    spark: SparkSession,
    input_folder: PathLike,
    output_folder: PathLike,
    state_folder: PathLike,
) -> dict[str, DataFrame]:
    """Append rows that exceed the maximum delay, unchanged, to side tables with the inputs' names and schemas.

    Returns the side table for each event type.
    """
    inputs = Tables(spark, input_folder)
    outputs = Tables(spark, output_folder)
    state_dir = Location(spark, state_folder)

    def append_late_rows(table_name: str) -> DataFrame:
        return append_available(
            inputs.stream(table_name).where(is_late()),
            outputs.location(table_name),
            state_dir / table_name,
        )

    return dict(
        zip(
            EVENT_TABLES,
            run_concurrently(
                spark,
                *(partial(append_late_rows, name) for name in EVENT_TABLES.values()),
            ),
        )
    )


def count_traffic(
    spark: SparkSession,
    input_folder: PathLike,
    output_folder: PathLike,
    state_folder: PathLike,
    finish: bool = False,
) -> DataFrame:
    """Append each stream's on-time event count and maximum delay per clock-aligned five-minute tumbling window.

    A window is written once the slowest stream's watermark has passed it, and is then final. Set ``finish`` when the
    input has ended permanently: a far-future sentinel row on every stream closes all windows except its own.
    """
    inputs = Tables(spark, input_folder)
    state_dir = Location(spark, state_folder)
    control_dir = (state_dir / "control").make_folder()
    if finish and not (control_dir / "end").exists():
        with (control_dir / "end").staged() as staging_file:
            staging_file.write_json(END_OF_TIME)
    sentinel_df = spark.readStream.text(control_dir.path).selectExpr(
        "timestamp_seconds(bigint(value)) AS created_at"
    )
    events_df = union(
        union(
            [
                inputs.stream(name)
                .where(~is_late())
                .select("created_at", "arrived_at"),
                sentinel_df,
            ]
        )
        .withColumn("event_type", lit(event_type))
        .withWatermark("created_at", f"{MAX_DELAY} seconds")
        for event_type, name in EVENT_TABLES.items()
    )
    windowed_df = events_df.groupBy(
        "event_type", window("created_at", f"{TICK_SECONDS} seconds")
    ).agg(
        count("*").alias("n_events"),
        F.max(unix_seconds("arrived_at") - created_ts()).alias("max_delay_s"),
    )
    traffic_df = windowed_df.selectExpr(
        "event_type",
        "unix_seconds(window.end) AS window_end",
        "n_events",
        "max_delay_s",
    )
    return append_available(traffic_df, output_folder, state_dir / "checkpoint")


def score_posts(
    posts_df: DataFrame,
    model: outliers.OutlierModel,
    output_folder: PathLike,
    state_folder: PathLike,
) -> DataFrame:
    """Append an outlier score for every streamed post that has a feature vector, including duplicates and late rows."""
    scores_df = outliers.score(richness.points(richness.with_cells(posts_df)), model)
    predictions_df = scores_df.select(
        "msg_id", "post_id", "center_no", "sq_dist", "unusual"
    )
    return append_available(predictions_df, output_folder, state_folder)
