"""Lexical richness features: each post is a point where x measures distinct words and y distinct bigrams.

Both are counts capped at 64 and divided by 64, so all points lie on a grid of at most 64 * 65 cells (``x64``,
``y64``). Counting posts per cell is lossless and reduces any number of posts to a bounded summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    lead,
    least,
    lit,
    size,
    when,
)

from threadpulse.defaults import MAX_DISTINCT_BIGRAMS, MIN_MODEL_POINTS
from threadpulse.functions.text import count_distinct_bigrams, words
from threadpulse.functions.time import TimeGrid, Schedule
from threadpulse.operators.relational import (
    with_column_evaluated_once,
    get_earliest_versions,
)

CELL = ("x64", "y64")


def coordinates() -> list[Column]:
    return [
        (col("x64") / MAX_DISTINCT_BIGRAMS).alias("x"),
        (col("y64") / MAX_DISTINCT_BIGRAMS).alias("y"),
    ]


def with_cells(
    rows: DataFrame, text_col: str = "content", skip_last_pair: bool = True
) -> DataFrame:
    """Replace a text column with its grid cell, which is null for text with fewer than two words."""
    tokens = col("_words")
    n_distinct = col("_distinct")
    has_enough_words = size(tokens) >= 2
    return (
        with_column_evaluated_once(rows, "_words", words(col(text_col)))
        .withColumn("_distinct", size(array_distinct(tokens)))
        .withColumns(
            {
                "x64": when(
                    has_enough_words, least(n_distinct, lit(MAX_DISTINCT_BIGRAMS))
                ),
                "y64": when(
                    has_enough_words,
                    count_distinct_bigrams(tokens, n_distinct, skip_last_pair),
                ),
            }
        )
        .drop(text_col, "_words", "_distinct")
    )


def post_features(post_events: DataFrame) -> DataFrame:
    """Return the author, ``ts`` and cell of each post's earliest version. Text is featurized before the shuffle."""
    return get_earliest_versions(
        with_cells(post_events), "post_id", "person_id", *CELL
    ).drop("msg_id")


def points(posts: DataFrame) -> DataFrame:
    return posts.where("x64 IS NOT NULL")


def cell_counts(posts: DataFrame) -> DataFrame:
    return points(posts).groupBy(*CELL).agg(count("*").alias("n_points"))


def batch_cell_counts(posts: DataFrame, report_grid: TimeGrid) -> DataFrame:
    """Count points per cell in each tumbling window, keyed by the window end (``report_ts``)."""
    report_ts = report_grid.after(col("ts")).alias("report_ts")
    return points(posts).groupBy(report_ts, *CELL).agg(count("*").alias("n_points"))


def cumulative_cell_counts(batches: DataFrame, schedule: Schedule) -> DataFrame:
    """For each report, return the cumulative and new point counts of every cell seen so far."""
    cell_window = Window.partitionBy(*CELL).orderBy("report_ts")
    intervals = batches.select(
        *CELL,
        "n_points",
        col("report_ts").alias("since"),
        lead("report_ts").over(cell_window).alias("until"),
        F.sum("n_points").over(cell_window).alias("n_total"),
    )
    return intervals.withColumn(
        "report_ts", explode(schedule.between(col("since"), col("until")))
    ).selectExpr(
        "report_ts", *CELL, "n_total", "IF(report_ts = since, n_points, 0) AS n_new"
    )


def post_batches(
    posts: DataFrame, schedule: Schedule, min_points: int = MIN_MODEL_POINTS
) -> DataFrame:
    """Return each report's batch size, including empty batches, and whether there are enough points to cluster."""
    sizes = posts.groupBy(schedule.grid.after(col("ts")).alias("report_ts")).agg(
        count("*").alias("n_posts"),
        count("x64").alias("n_points"),
        count_distinct("person_id").alias("n_authors"),
    )
    # This unpartitioned window processes only one row per report, regardless of event volume.
    running_total = F.sum("n_points").over(Window.orderBy("report_ts"))
    per_report = (
        schedule.table(posts.sparkSession).join(sizes, "report_ts", "left").fillna(0)
    )
    return per_report.withColumn("total_points", running_total).withColumn(
        "ready", col("total_points") > min_points
    )
