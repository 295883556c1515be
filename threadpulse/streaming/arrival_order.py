"""Restore the arrival order of raw messages across micro-batches.

Whether an event was missed depends on which watermark messages arrived before it, on any shard. However, a micro-batch
can end anywhere: between overlapping files, between shards, or within one timestamp. All messages, including
watermarks, are therefore buffered until the *low watermark* passes them. This is an arrival time before which every
message has been read:

* no available but unread message arrived before it, and
* every expected shard has sent a message at or after it, so none can still send an earlier one.

Each micro-batch emits the messages between the previous low watermark and the new one. Messages with the same timestamp
are thus emitted together, in ascending time ranges, however the input was batched. Buffered messages are not copied:
they stay in the micro-batch that read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from threadpulse.functions.time import DISTANT_PAST
from threadpulse.operators.relational import union
from threadpulse.session import run_concurrently
from threadpulse.sources.feeds import ALL_READ, BatchMetadata, TopicFeed
from threadpulse.sources.roster import ShardSet, Shard, from_rows, to_rows
from threadpulse.storage.tables import BatchLog

MESSAGES = "messages"

_INITIAL_STATE = {"low_water": DISTANT_PAST, "newest": [], "holding": []}


def compute_low_watermark(
    latest_arrivals: dict[Shard, int],
    shard_set: ShardSet,
    earliest_unread: int | None,
    complete: bool,
) -> int:
    """Compute the low watermark from each shard's latest arrival and the feed's lower bound on unread arrivals.

    If the input is ``complete``, everything that has arrived so far has been delivered. In that case, once every shard
    has sent a message, only unread messages hold back the low watermark and idle shards are ignored.
    """
    if not shard_set or not shard_set <= latest_arrivals.keys():
        return DISTANT_PAST
    if complete and earliest_unread is not None:
        return min(earliest_unread, max(latest_arrivals.values()) + 1)
    return min(
        ALL_READ if earliest_unread is None else earliest_unread,
        *(latest_arrivals[shard] for shard in shard_set),
    )


class ArrivalOrderBuffer:
    """Message buffer for a job that stores each micro-batch and its metadata as a batch in ``batch_log``."""

    def __init__(self, batch_log: BatchLog):
        self.stored = batch_log

    def pass_on(
        self,
        feed: TopicFeed,
        messages: DataFrame,
        metadata: BatchMetadata,
        batch_id: int,
        shard_set: ShardSet,
        complete: bool,
    ) -> DataFrame:
        """Store a micro-batch's ``messages`` and return the new and buffered messages that are ready to emit.

        An out-of-order message with an arrival time before the previous low watermark is emitted immediately.
        """
        previous_state = metadata.recall("order", _INITIAL_STATE)
        (metadata.current / MESSAGES).write_table(messages)
        messages, arrival_micros = (
            metadata.current / MESSAGES
        ).read_table(), unix_micros("arrived_at")
        batch_max_arrivals, earliest_unread = run_concurrently(
            messages.sparkSession,
            lambda: from_rows(
                messages.groupBy("topic", "shard").agg(F.max(arrival_micros)).collect()
            ),
            lambda: feed.low_water(messages, metadata),
        )
        latest_arrivals = from_rows(previous_state["newest"])
        latest_arrivals.update(
            {
                shard: max(ts, latest_arrivals.get(shard, ts))
                for shard, ts in batch_max_arrivals.items()
            }
        )
        low_watermark = max(
            previous_state["low_water"],
            compute_low_watermark(
                latest_arrivals, shard_set, earliest_unread, complete
            ),
        )

        buffered_batches = [
            *previous_state["holding"],
            (batch_id, max(batch_max_arrivals.values(), default=DISTANT_PAST)),
        ]
        buffered_batches = [
            (batch, max_arrival)
            for batch, max_arrival in buffered_batches
            if max_arrival >= low_watermark
        ]
        metadata.keep(
            "order",
            {
                "low_water": low_watermark,
                "newest": to_rows(latest_arrivals),
                "holding": buffered_batches,
            },
        )
        if previous_state["holding"] and low_watermark > previous_state["low_water"]:
            paths = [
                (self.stored.batch(batch) / MESSAGES).path
                for batch, _ in previous_state["holding"]
            ]
            buffered_messages = messages.sparkSession.read.schema(
                messages.schema
            ).parquet(*paths)
            messages = union(
                [
                    messages,
                    buffered_messages.where(
                        arrival_micros >= previous_state["low_water"]
                    ),
                ]
            )
        return messages.where(arrival_micros < low_watermark)

    def oldest_holding(self, batch_id: int) -> int:
        """Return the ID of the oldest micro-batch still buffered after ``batch_id``, or ``batch_id`` if none is."""
        buffered_batches = (
            BatchMetadata(None, self.stored.batch(batch_id)).kept("order")["holding"]
            if batch_id >= 0
            else []
        )
        return min((batch for batch, _ in buffered_batches), default=batch_id)
