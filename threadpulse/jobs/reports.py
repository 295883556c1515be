"""Batch jobs that compute the three reports from the full event history."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from threadpulse.defaults import FOLLOW_WINDOW, TRACKED_PERSON_IDS
from threadpulse.functions.time import ReportCalendar, Schedule
from threadpulse.jobs.loading import GRAPH_DATASETS, decode_and_materialize
from threadpulse.operators import activity, follow, outliers, richness
from threadpulse.operators.graph import SocialGraph
from threadpulse.operators.history import EventHistory
from threadpulse.operators.outliers import Detector
from threadpulse.operators.relational import (
    get_earliest_versions,
    lookup,
    prefilter,
    union,
)
from threadpulse.session import run_concurrently
from threadpulse.sources import files
from threadpulse.sources.records import EVENT_SCHEMAS, filter_valid
from threadpulse.storage.location import PathLike
from threadpulse.storage.scratch import (
    create_literal_df,
    materialize,
    materialize_with_metrics,
)
from threadpulse.storage.tables import VersionedTables

# Input datasets for each task.
TASK_DATASETS = {
    "post-stats": tuple(EVENT_SCHEMAS),
    "who-to-follow": (*EVENT_SCHEMAS, *GRAPH_DATASETS),
    "unusual-activity": ("posts",),
}


def build_people_table(spark: SparkSession, person_ids: Iterable[int]) -> DataFrame:
    return create_literal_df(
        spark, [(person_id,) for person_id in set(person_ids)], "person_id bigint"
    )


def post_stats(history: EventHistory) -> dict[str, DataFrame]:
    """Compute the ``counts`` and ``engaged`` reports in a single pass over the interaction timeline."""
    interactions = history.interactions(distinct=False)
    calendar = history.calendar
    deltas = activity.metric_deltas(
        interactions, activity.post_audience(interactions), calendar.ticks
    )
    states, first_interaction = run_concurrently(
        interactions.sparkSession,
        lambda: materialize(activity.cumulative_states(deltas, activity.TOTALS)),
        lambda: history.first_interaction,
    )
    return activity.post_stats(
        states, calendar.counts_reports(), calendar.engaged_reports(first_interaction)
    )


def get_engaged_forums(history: EventHistory, people: DataFrame) -> DataFrame:
    """Return the forums of the active posts that each person in ``people`` engaged with, per hourly report."""
    interactions = history.interactions(distinct=False)
    engagements = materialize(follow.engagements(interactions, people))
    posts = get_earliest_versions(
        prefilter(history.posts, engagements, "post_id"), "post_id", "forum_id"
    )
    return follow.interest_forums(
        follow.active_engagements_from_log(
            interactions, engagements, history.calendar.follow_reports()
        ),
        posts,
    )


def compute_recommendation_inputs(
    history: EventHistory,
    graph: SocialGraph,
    people: DataFrame,
    bans: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Concurrently compute the two independent inputs to follow recommendations: engaged forums and shortlists."""
    forums, shortlists = run_concurrently(
        people.sparkSession,
        lambda: materialize(get_engaged_forums(history, people)),
        lambda: materialize(follow.shortlists(graph.materialized(), people, bans=bans)),
    )
    return forums, shortlists


def refresh_recommendations(
    history: EventHistory, graph: SocialGraph, output_folder: PathLike
) -> DataFrame:
    """Recompute recommendations for every known person as of the first report after the latest event, then
    overwrite and return the ``recommendations`` table in ``output_folder``."""
    report_ts = history.calendar.follow_reports().last
    engagements = activity.active_post_people(
        history.interactions(distinct=False), report_ts, FOLLOW_WINDOW
    )
    forum_engagements = lookup(
        engagements, history.first_posts("forum_id"), "post_id", "inner"
    )
    ranked = follow.recommend_everyone(
        graph, forum_engagements.select("person_id", "forum_id").distinct()
    )
    store = VersionedTables(ranked.sparkSession, output_folder)
    store.replace(
        recommendations=ranked.select(
            lit(report_ts).cast("bigint").alias("report_ts"), "*"
        )
    )
    return store.read("recommendations")


def compute_post_features(post_events: DataFrame) -> tuple[DataFrame, Schedule]:
    """Compute text features once per post. Return the materialized posts and the 12-hour report schedule."""
    posts, ts_range = materialize_with_metrics(
        richness.post_features(post_events), origin=F.min("ts"), latest=F.max("ts")
    )
    return posts, ReportCalendar(**ts_range).model_reports()


def detect_outlier_posts(
    post_events: DataFrame, detector: Detector = Detector()
) -> DataFrame:
    """Return the posts flagged as outliers in the first 12-hour report after they were posted."""
    posts, schedule = compute_post_features(post_events)
    models = detector.report_models(
        richness.batch_cell_counts(posts, schedule.grid), schedule
    )
    return outliers.find_outlier_posts(posts, models, schedule.grid)


def unusual_activity(
    post_events: DataFrame, detector: Detector = Detector()
) -> dict[str, DataFrame]:
    """Compute the ``models``, ``plots`` and ``suspects`` tables for every 12-hour report."""
    posts, schedule = compute_post_features(post_events)
    return detector.report_tables(
        posts, richness.batch_cell_counts(posts, schedule.grid), schedule
    )


def run_task(
    spark: SparkSession,
    data_folder: PathLike,
    task: str,
    output_folder: PathLike,
    *,
    limit: int | None = None,
    people: Iterable[int] = TRACKED_PERSON_IDS,
    detector: Detector = Detector(),
) -> VersionedTables:
    """Decode a data folder, run a task from ``TASK_DATASETS``, and overwrite its report and ``quarantine`` tables.

    ``limit`` caps the lines read from each event dataset. If versions share a timestamp, the earlier line is used.
    """
    if task not in TASK_DATASETS:
        raise ValueError(
            f"unknown task {task!r}; choose one of {', '.join(TASK_DATASETS)}"
        )
    source = files.DataFolder(spark, data_folder)
    lines = source.lines(TASK_DATASETS[task])
    if limit is not None:
        events = files.get_first_records(
            files.filter_data_lines(lines, *EVENT_SCHEMAS), limit
        )
        lines = union([events, files.filter_data_lines(lines, *GRAPH_DATASETS)])
    decoded = decode_and_materialize(lines, TASK_DATASETS[task])
    valid_dfs = {
        dataset: filter_valid(df).withColumnRenamed("line_id", "msg_id")
        for dataset, df in decoded.items()
    }
    if task == "unusual-activity":
        reports = unusual_activity(valid_dfs["posts"], detector)
    elif task == "post-stats":
        reports = post_stats(
            EventHistory(*(valid_dfs[dataset] for dataset in EVENT_SCHEMAS))
        )
    else:
        history = EventHistory(*(valid_dfs[dataset] for dataset in EVENT_SCHEMAS))
        graph = SocialGraph.of(*(valid_dfs[dataset] for dataset in GRAPH_DATASETS))
        forums, shortlists = compute_recommendation_inputs(
            history, graph, build_people_table(spark, people)
        )
        reports = {"recommendations": follow.recommendation_lists(forums, shortlists)}
        for dataset, parent_dataset in files.EDGE_PARENT_DATASETS.items():
            decoded[dataset] = files.validate_left_ids(
                decoded[dataset], dataset, valid_dfs[parent_dataset]
            )
    store = VersionedTables(spark, output_folder)
    store.replace(quarantine=source.quarantine(decoded.values()), **reports)
    return store
