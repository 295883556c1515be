"""Streaming follow recommendations."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.defaults import FOLLOW_WINDOW
from threadpulse.operators import activity, follow
from threadpulse.operators.graph import SocialGraph
from threadpulse.operators.relational import prefilter, union
from threadpulse.session import run_concurrently
from threadpulse.storage.keyed import StateSpec
from threadpulse.storage.location import PathLike
from threadpulse.storage.scratch import materialize, new_scratch_folder
from threadpulse.storage.tables import VersionedTables
from threadpulse.streaming.post_stats import STEPS_STATE
from threadpulse.streaming.settled import SettledStream, Step
from threadpulse.streaming.threads import ALL_INPUTS, POSTS_STATE, link_step


def _get_first_engagements(engagements: DataFrame) -> DataFrame:
    return engagements.groupBy("post_id", "person_id").agg(
        F.min("first_ts").alias("first_ts")
    )


ENGAGEMENTS_STATE = StateSpec("engagements", "post_id", _get_first_engagements)


class WhoToFollow(SettledStream):
    """Appends each completed hourly report to ``recommendations``: five suggestions per target user in ``people``.

    The graph defaults to the one in the input folder and is read once per instance. Engagement state is kept for
    target users only, so a user added later has no engagement history from before that point.
    """

    inputs = ALL_INPUTS
    window = FOLLOW_WINDOW

    def __init__(
        self,
        spark: SparkSession,
        input_folder: PathLike,
        output_folder: PathLike,
        state_folder: PathLike,
        people: DataFrame,
        graph: SocialGraph | None = None,
    ):
        super().__init__(spark, input_folder, output_folder, state_folder)
        self.people = people
        self.graph = graph or self.tables.graph()
        self._shortlist_folder = new_scratch_folder(spark)

    @cached_property
    def shortlists(self) -> DataFrame:
        """Candidate shortlists, computed by the first step and persisted outside that step's scratch scope."""
        store = VersionedTables(self.spark, self._shortlist_folder)
        store.replace(
            shortlists=follow.shortlists(self.graph.materialized(), self.people)
        )
        return store.read("shortlists")

    def process(self, step: Step) -> None:
        events, shortlists = run_concurrently(
            self.spark, lambda: link_step(step), lambda: self.shortlists
        )
        new_engagements = step.remember(
            ENGAGEMENTS_STATE, follow.engagements(events.interactions, self.people)
        )

        def get_engagements(posts: DataFrame) -> DataFrame:
            return union(
                [
                    step.look_up(ENGAGEMENTS_STATE, new_engagements, posts),
                    new_engagements,
                ]
            )

        # A post's activity matters only once a target user engages with it, and that engagement is itself activity.
        tracked = prefilter(
            events.interactions, get_engagements(events.interactions), "post_id"
        )
        changes = step.remember(
            step.recent(STEPS_STATE, self.window),
            activity.steps(tracked, step.calendar.ticks),
        )
        schedule = step.calendar.follow_reports()
        if step.is_due(schedule):
            recent = union(
                [step.recall_recent(STEPS_STATE, changes, self.window), changes]
            )
            interests = follow.active_engagements(
                recent,
                _get_first_engagements(get_engagements(recent)),
                schedule,
                self.window,
            )
            posts = union(
                [
                    step.look_up(POSTS_STATE, events.posts, recent),
                    prefilter(events.posts, recent, "post_id"),
                ]
            )
            forums = materialize(follow.interest_forums(interests, posts))
            step.publish(
                "recommendations", follow.recommendation_lists(forums, shortlists)
            )
