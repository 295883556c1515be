"""Event-time ordering across the three input streams."""

from __future__ import annotations

from pyspark.sql.functions import coalesce, col

from threadpulse.operators.relational import with_row_number
from threadpulse.streaming.settled import SettledStream, Step
from threadpulse.streaming.threads import ALL_INPUTS


class EventOrderer(SettledStream):
    """Buffers on-time events until their tick is finalized, then appends them to ``events`` as one ordered sequence.

    ``release_no`` is the 1-based row number within a tick, ordered by event time and then by the remaining columns.
    Events are not deduplicated.
    """

    inputs = ALL_INPUTS

    def process(self, step: Step) -> None:
        events_df = step.settled.select(
            step.calendar.ticks.after(col("ts")).alias("tick_ts"),
            "ts",
            "event_type",
            coalesce("comment_id", "post_id").alias("ref_id"),
            "person_id",
        )
        step.publish(
            "events",
            with_row_number(
                events_df, "release_no", keys=["tick_ts"], order=events_df.columns[1:]
            ),
        )
