"""Streaming statistics for active posts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from threadpulse.defaults import STATS_WINDOW
from threadpulse.operators import activity
from threadpulse.operators.relational import union
from threadpulse.session import run_concurrently
from threadpulse.storage.keyed import StateSpec
from threadpulse.storage.location import PathLike
from threadpulse.storage.scratch import materialize
from threadpulse.streaming.settled import SettledStream, Step
from threadpulse.streaming.state_store import KeyedState
from threadpulse.streaming.threads import ALL_INPUTS, link_step

_POST_PERSON_KEY = ["post_id", "person_id"]
_POST_STATE_COLUMNS = ("tick", "last_ts", *activity.TOTALS)


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest totals per post. Timestamps and totals never decrease, so each column's max is its latest."""
    return totals.groupBy("post_id").agg(
        *(F.max(name).alias(name) for name in _POST_STATE_COLUMNS)
    )


# A post's totals after each step that changed them, retained while the post is active.
ACTIVE_POSTS_STATE = StateSpec("active", fold=_get_latest_totals)

# The latest interaction per post and tick.
STEPS_STATE = StateSpec("steps")


class PostStats(SettledStream):
    """Appends each final report to ``counts`` (comments and replies) or ``engaged`` (distinct people).

    A person can engage with a post again at any time, so Spark's state store holds the first engagement time per post
    and person, along with each post's totals. Each step looks up only the posts and people with new events, in a single
    request, and reads the active posts if a report is due.
    """

    inputs = ALL_INPUTS
    window = STATS_WINDOW

    def __init__(
        self,
        spark: SparkSession,
        input_folder: PathLike,
        output_folder: PathLike,
        state_folder: PathLike,
    ):
        super().__init__(spark, input_folder, output_folder, state_folder)
        aggregations = [
            F.min("first_ts").alias("first_ts"),
            *(F.max(name).alias(name) for name in _POST_STATE_COLUMNS),
        ]
        self.store = KeyedState(
            self.state / "store", [*_POST_PERSON_KEY, "is_person"], aggregations
        )

    def close(self) -> None:
        self.store.close()

    def _consult_store(
        self, step: Step, interactions_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return this step's first-time engagements and the prior totals of at least the posts in ``interactions_df``.

        A step's new totals depend on this result, so they are upserted with the next step's request. Steps run in
        event-time order, so a person is new to a post if and only if their first engagement falls within this step.
        """
        audience_df = activity.post_audience(interactions_df).drop("last_ts")
        empty_totals_df = activity.metric_deltas(
            interactions_df, audience_df, step.calendar.ticks
        ).limit(0)
        previous_totals_df = (
            self.memory_table(ACTIVE_POSTS_STATE).batch(step.serial - 1)
            if step.serial
            else empty_totals_df
        )
        # A provisional step must not persist its engagements, so it looks them up with a null timestamp.
        person_requests_df = interactions_df.selectExpr(
            *_POST_PERSON_KEY,
            f"IF({step.tentative}, NULL, ts) AS first_ts",
            "true AS is_person",
        )
        post_requests_df = union(
            [interactions_df.select("post_id"), previous_totals_df]
        ).withColumn("is_person", lit(False))
        state_df = self.store.merge(union([person_requests_df, post_requests_df]))
        first_engagements_df = state_df.where("is_person").select(*audience_df.columns)
        if step.tentative:
            first_engagements_df = (
                union([first_engagements_df, audience_df])
                .groupBy(*_POST_PERSON_KEY)
                .agg(F.min("first_ts").alias("first_ts"))
            )
        totals_df = state_df.where("tick IS NOT NULL").select(*empty_totals_df.columns)
        return (
            first_engagements_df.where(col("first_ts") >= step.calendar.since),
            totals_df,
        )

    def due_reports(self, step: Step) -> dict[str, DataFrame]:
        """Apply a step to the state and return the reports it completes, keyed by name."""
        interactions_df = link_step(step).interactions
        (first_engagements_df, totals_df), first_interaction_ts = run_concurrently(
            self.spark,
            partial(self._consult_store, step, interactions_df),
            lambda: step.fix(
                "first_interaction", lambda: interactions_df.agg(F.min("ts")).first()[0]
            ),
        )
        schedules = {
            "counts": step.calendar.counts_reports(),
            "engaged": step.calendar.engaged_reports(first_interaction_ts),
        }
        due_report_names = [
            name for name, schedule in schedules.items() if step.is_due(schedule)
        ]
        if due_report_names:
            totals_df = _get_latest_totals(
                union(
                    [
                        totals_df,
                        step.recall_recent(ACTIVE_POSTS_STATE, totals_df, self.window),
                    ]
                )
            )
        deltas_df = activity.metric_deltas(
            interactions_df, first_engagements_df, step.calendar.ticks
        )
        cumulative_df = materialize(
            activity.cumulative_states(union([totals_df, deltas_df]), activity.TOTALS)
        )
        updated_totals_df = cumulative_df.where(
            isnull("next_tick") & (col("tick") > step.calendar.since)
        ).drop("next_tick")
        step.leave(step.recent(ACTIVE_POSTS_STATE, self.window), updated_totals_df)
        reports = activity.post_stats(cumulative_df, window=self.window, **schedules)
        return {name: reports[name] for name in due_report_names}

    def process(self, step: Step) -> None:
        run_concurrently(
            self.spark,
            *(
                partial(step.publish, name, df)
                for name, df in self.due_reports(step).items()
            ),
        )

    def reports(self) -> DataFrame:
        """Return the union of both published reports."""
        return activity.union_reports(
            counts=self.read("counts"), engaged=self.read("engaged")
        )


class ProvisionalPostStats(PostStats):
    """Also appends a provisional ``revision`` of the pending reports to ``provisional`` after every micro-batch.

    A revision shows what the pending reports would contain if the input ended now. It fully supersedes the previous
    revision, and a final report supersedes all revisions.
    """

    def review(self, step: Step) -> None:
        if step.last:
            provisional_df = self.reports().limit(0)
        else:
            provisional_df = activity.union_reports(
                **self.due_reports(step.look_ahead())
            )
        step.publish(
            "provisional",
            provisional_df.withColumn("revision", lit(step.number).cast("bigint")),
        )

    def revisions(self) -> DataFrame:
        """Return all published rows: provisional ones with their ``revision``, and final ones flagged ``is_final``."""
        return union([self.reports(), self.read("provisional")]).withColumn(
            "is_final", isnull("revision")
        )

    def current(self) -> DataFrame:
        """Return the final reports and the latest revision of the pending ones."""
        latest_revision = self.output_log("provisional").last_number()
        return (
            self.revisions()
            .where(col("is_final") | (col("revision") == latest_revision))
            .drop("revision")
        )


class FirstEngagements(SettledStream):
    """Appends the time of each person's first like, comment or reply on each post to ``newcomers``, exactly once."""

    inputs = ALL_INPUTS

    def __init__(
        self,
        spark: SparkSession,
        input_folder: PathLike,
        output_folder: PathLike,
        state_folder: PathLike,
    ):
        super().__init__(spark, input_folder, output_folder, state_folder)
        self.store = KeyedState(
            self.state / "store", _POST_PERSON_KEY, [F.min("ts").alias("first_ts")]
        )

    def close(self) -> None:
        self.store.close()

    def process(self, step: Step) -> None:
        state_df = self.store.merge(
            link_step(step).interactions.select(*_POST_PERSON_KEY, "ts")
        )
        step.publish(
            "newcomers", state_df.where(col("first_ts") >= step.calendar.since)
        )


class PostExpiry(SettledStream):
    """Appends to ``changes`` each tick at which a post becomes active or expires after a window of inactivity."""

    inputs = ALL_INPUTS
    window = STATS_WINDOW

    def process(self, step: Step) -> None:
        calendar = step.calendar
        new_activity_df = activity.steps(link_step(step).interactions, calendar.ticks)
        new_activity_df = step.remember(
            step.recent(STEPS_STATE, self.window), new_activity_df
        )
        recent_activity_df = union(
            [
                step.recall_recent(STEPS_STATE, new_activity_df, self.window),
                new_activity_df,
            ]
        )
        due_ticks = calendar.ticks_after(calendar.since)
        changes_df = activity.state_changes(
            recent_activity_df, calendar.ticks, self.window
        )
        step.publish(
            "changes",
            changes_df.where(col("tick_ts").between(due_ticks.first, due_ticks.last)),
        )
