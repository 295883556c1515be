"""The full history of the three event streams, and derived results that most analyses share."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from threadpulse.functions.time import ReportCalendar, TimeGrid, created_ts, tick_grid
from threadpulse.operators import activity
from threadpulse.operators.relational import get_earliest_versions, union
from threadpulse.operators.threads import (
    deduplicate_comments,
    linked_comments,
    resolve_threads,
)


@dataclass(frozen=True)
class EventHistory:
    """Raw posts, comments and likes, including duplicate deliveries and later versions.

    The calendar and the reply threads are computed lazily and cached.
    """

    posts: DataFrame
    comments: DataFrame
    likes: DataFrame

    def where(self, condition: Column) -> EventHistory:
        return EventHistory(
            self.posts.where(condition),
            self.comments.where(condition),
            self.likes.where(condition),
        )

    def events(self, *columns: str) -> DataFrame:
        """Union all streams, selecting ``event_type`` followed by the given columns."""
        streams = {"post": self.posts, "comment": self.comments, "like": self.likes}
        return union(
            df.select(lit(name).alias("event_type"), *columns)
            for name, df in streams.items()
        )

    @cached_property
    def origin(self) -> int | None:
        """The timestamp of the earliest post, used as the origin of the tick grid."""
        return self.posts.agg(F.min(created_ts())).first()[0]

    @property
    def ticks(self) -> TimeGrid:
        return tick_grid(self.origin)

    @cached_property
    def calendar(self) -> ReportCalendar:
        return ReportCalendar(
            self.origin, self.events("created_at").agg(F.max(created_ts())).first()[0]
        )

    def first_posts(self, *columns: str) -> DataFrame:
        """Return ``post_id``, ``msg_id``, ``ts`` and the given columns of each post's earliest version."""
        return get_earliest_versions(self.posts, "post_id", *columns)

    def post_times(self) -> DataFrame:
        return self.posts.groupBy("post_id").agg(F.min(created_ts()).alias("ts"))

    @cached_property
    def threads(self) -> DataFrame:
        return resolve_threads(
            deduplicate_comments(self.comments), self.post_times(), self.ticks
        )

    def interactions(self, distinct: bool = True) -> DataFrame:
        likes = self.likes.withColumn("ts", created_ts())
        return activity.interactions(likes, linked_comments(self.threads), distinct)

    @cached_property
    def first_interaction(self) -> int | None:
        return self.interactions(distinct=False).agg(F.min("ts")).first()[0]
