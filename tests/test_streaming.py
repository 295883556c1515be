"""Streaming jobs match their batch results regardless of micro-batch boundaries and crash points."""

import random
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Crash,
    append_parquet_file,
    append_rows,
    assert_rows_equal,
    to_multiset,
    run_duckdb_query,
)
from threadpulse.functions.time import is_late
from threadpulse.plans import (
    activity_sql,
    anomaly_sql,
    follow_sql,
    threads_sql,
    topics_sql,
    traffic_sql,
)
from threadpulse.plans.activity import provisional_post_stats
from threadpulse.sources.feeds import Capture
from threadpulse.sources.tables import EVENT_TABLES, Tables
from threadpulse.storage import keyed
from threadpulse.storage.location import Location
from threadpulse.streaming.ingest import TopicIngest
from threadpulse.streaming.ordering import EventOrderer
from threadpulse.streaming.post_stats import (
    FirstEngagements,
    PostExpiry,
    PostStats,
    ProvisionalPostStats,
)
from threadpulse.streaming.threads import CommentDeduplicator, ReplyLinker
from threadpulse.streaming.unusual_activity import PointCounter, UnusualActivity
from threadpulse.streaming.who_to_follow import WhoToFollow

NUM_DELIVERIES = 5

JOBS = {
    PostStats: (lambda job: job.reports(), activity_sql.POST_STATS_SQL),
    ProvisionalPostStats: (
        lambda job: job.current().drop("is_final"),
        activity_sql.POST_STATS_SQL,
    ),
    PostExpiry: (lambda job: job.read("changes"), activity_sql.STREAM_POST_EXPIRY_SQL),
    FirstEngagements: (
        lambda job: job.read("newcomers"),
        activity_sql.STREAM_FIRST_ENGAGEMENTS_SQL,
    ),
    WhoToFollow: (
        lambda job: job.read("recommendations"),
        follow_sql.WHO_TO_FOLLOW_SQL,
    ),
    ReplyLinker: (lambda job: job.read("links"), threads_sql.STREAM_LINK_REPLIES_SQL),
    CommentDeduplicator: (
        lambda job: job.read("comments"),
        threads_sql.STREAM_DEDUP_COMMENTS_SQL,
    ),
    EventOrderer: (
        lambda job: job.read("events"),
        traffic_sql.STREAM_ORDERED_EVENTS_SQL,
    ),
    PointCounter: (lambda job: job.read("points"), anomaly_sql.STREAM_POINTS_SQL),
    UnusualActivity: (
        lambda job: job.read("suspects")["report_ts", "person_id"],
        anomaly_sql.UNUSUAL_ACTIVITY_SQL,
    ),
}


def split_into_uneven_batches(folder, name):
    """Sort a table by arrival time and split it at per-table offsets, possibly between rows with the same time."""
    table = pq.read_table(Path(folder) / f"{name}.parquet").sort_by("arrived_at")
    rng = random.Random(name)
    fractions = [0, 0.002, rng.uniform(0.2, 0.6), rng.uniform(0.6, 0.9), 0.97, 1]
    offsets = [int(fraction * table.num_rows) for fraction in fractions]
    return [table[start:stop] for start, stop in zip(offsets, offsets[1:])]


class CrashInjector:
    """Crashes a job just before one of its writes is committed."""

    def __init__(self):
        self.writes_left, self.lock = {}, threading.Lock()

    def before_write(self, target: Location) -> None:
        with self.lock:
            for folder in self.writes_left:
                if target.path.startswith(f"{folder}/"):
                    self.writes_left[folder] -= 1
                    if self.writes_left[folder] == 0:
                        raise Crash

    def kill_and_rerun(self, folder, crash_at_write: int, run_job) -> bool:
        """Crash the job at the given write and rerun it. Return whether the first attempt reached that write."""
        with self.lock:
            self.writes_left[folder] = crash_at_write
        try:
            run_job()
        except StreamingQueryException as error:
            assert "Crash" in str(error)
            run_job()
            return True
        return False


@pytest.fixture(scope="module")
def saboteur():
    injector = CrashInjector()
    rename = Location.rename
    look_up = keyed.StateTable.look_up

    def rename_or_crash(source, target):
        injector.before_write(target)
        rename(source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "rename", rename_or_crash)
        # Shrink the key ranges so that the few test IDs span several of them.
        patch.setattr(keyed, "RANGE_BITS", 9)
        patch.setattr(keyed, "N_RANGES", 8)
        patch.setattr(keyed, "SMALL_BYTES", 0)
        # Force pruning on every state lookup, regardless of step size.
        patch.setattr(
            keyed.StateTable,
            "look_up",
            lambda table, step, keys, _: look_up(table, step, keys),
        )
        yield injector


@pytest.fixture(scope="module")
def battered_jobs(spark, odd_folder, saboteur, tmp_path_factory):
    """Run every job on uneven batches, injecting repeated crashes and corrupting the state it reports as obsolete."""
    reader = Tables(spark, odd_folder)

    def run_with_faults(job_type, work_dir):
        options = (
            {"people": reader.read("watchlist"), "graph": reader.graph()}
            if job_type is WhoToFollow
            else {}
        )
        table_names = [EVENT_TABLES[event_type] for event_type in job_type.inputs]
        batches = {
            name: split_into_uneven_batches(odd_folder, name) for name in table_names
        }

        def create_job():
            job = job_type(
                spark,
                work_dir / "input",
                work_dir / "output",
                work_dir / "state",
                **options,
            )
            job.rollup_every = 2
            return job

        n_crashes = 0
        for batch_id, crash_at_write in enumerate([1, 3, 8, 6, 4]):
            for name in table_names:
                append_parquet_file(work_dir / "input", name, batches[name][batch_id])
            n_crashes += saboteur.kill_and_rerun(
                work_dir,
                crash_at_write,
                lambda is_last=batch_id == NUM_DELIVERIES - 1: create_job().run(
                    is_last
                ),
            )
            for folder in create_job().obsolete_state():
                for file in Path(folder).rglob("*.parquet"):
                    file.write_bytes(b"unreadable on purpose")
        assert n_crashes >= 2 and create_job().obsolete_state()
        return create_job()

    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            job_type: pool.submit(
                run_with_faults, job_type, tmp_path_factory.mktemp("job")
            )
            for job_type in JOBS
        }


@pytest.mark.parametrize("job_type", JOBS)
def test_output_is_exactly_once_after_crash_recovery(
    battered_jobs, odd_folder, job_type
):
    read_result, sql = JOBS[job_type]
    assert_rows_equal(
        read_result(battered_jobs[job_type].result()), run_duckdb_query(odd_folder, sql)
    )


def test_late_rows_go_to_side_output(battered_jobs, odd_folder):
    late_df = battered_jobs[PostStats].result().read("late").where("reason = 'delay'")
    timestamp_exprs = ["unix_seconds(created_at)", "unix_seconds(arrived_at)"]
    actual_df = late_df.selectExpr(
        "event_type", "coalesce(comment_id, post_id)", "person_id", *timestamp_exprs
    )
    assert_rows_equal(
        actual_df, run_duckdb_query(odd_folder, traffic_sql.LATE_EVENTS_SQL)
    )


@pytest.mark.parametrize("job_type", [PostStats, WhoToFollow, UnusualActivity])
def test_late_rows_preserve_all_columns(spark, battered_jobs, odd_folder, job_type):
    late_df = battered_jobs[job_type].result().read("late")
    for event_type in job_type.inputs:
        expected_df = (
            Tables(spark, odd_folder).read(EVENT_TABLES[event_type]).where(is_late())
        )
        assert_rows_equal(
            late_df.where(f"event_type = '{event_type}'").select(*expected_df.columns),
            expected_df,
        )


def test_plot_point_counts_match_fitted_models(battered_jobs):
    job = battered_jobs[UnusualActivity].result()
    expected = [
        (
            model.report_ts,
            sum(center.n_points for center in model.centers),
            model.n_points - model.n_outliers,
            model.n_outliers,
        )
        for model in job.read("models").where("fitted").collect()
    ]
    pivoted = (
        job.read("plots")
        .groupBy("report_ts")
        .pivot("point_type", ["center", "normal", "outlier"])
    )
    assert len(expected) > 2
    assert_rows_equal(pivoted.sum("n_points").fillna(0), expected)


def make_event(created_at, arrived_at, **columns):
    return {
        "person_id": 1,
        "created_at": created_at,
        "arrived_at": arrived_at,
        **columns,
    }


def test_provisional_stats_are_revised_then_finalized(spark, tmp_path):
    job = ProvisionalPostStats(spark, tmp_path, tmp_path / "output", tmp_path / "state")

    def read_counts():
        return job.current().where("report = 'counts'").drop("report", "n_people")

    append_rows(
        tmp_path,
        "post_events",
        [
            make_event(0, 5, msg_id=1, post_id=1),
            make_event(2000, 2001, msg_id=2, post_id=2),
        ],
    )
    append_rows(
        tmp_path,
        "comment_events",
        [make_event(2050, 2051, msg_id=1, comment_id=8, reply_to_comment_id=7)],
    )
    append_rows(
        tmp_path,
        "like_events",
        [make_event(10, 11, post_id=1), make_event(2010, 2011, post_id=1)],
    )
    job.run()
    assert_rows_equal(read_counts(), [(2100, 1, 0, 0, False)])

    append_rows(
        tmp_path,
        "comment_events",
        [make_event(2040, 2340, msg_id=2, comment_id=7, reply_to_post_id=1)],
    )
    job.run()
    assert_rows_equal(read_counts(), [(2100, 1, 1, 1, False)])

    append_rows(tmp_path, "post_events", [make_event(2400, 2400, msg_id=3, post_id=3)])
    append_rows(
        tmp_path,
        "comment_events",
        [make_event(2400, 2400, msg_id=3, comment_id=9, reply_to_post_id=1)],
    )
    append_rows(tmp_path, "like_events", [make_event(2400, 2400, post_id=1)])
    job.run()
    assert_rows_equal(read_counts(), [(2100, 1, 1, 1, True), (3900, 1, 2, 1, False)])


def test_revisions_converge_to_final_reports(spark, odd_folder):
    revisions_df = provisional_post_stats(spark, odd_folder)
    final_df = revisions_df.where("is_final").drop("revision", "is_final")
    assert_rows_equal(
        final_df, run_duckdb_query(odd_folder, activity_sql.POST_STATS_SQL)
    )
    assert_rows_equal(
        revisions_df.where("NOT is_final").select("revision").distinct(),
        [(0,), (1,), (2,)],
    )


def test_streams_single_file_table_and_rejects_shared_output(
    spark, sample_folder, tmp_path
):
    job = CommentDeduplicator(
        spark, sample_folder, tmp_path / "output", tmp_path / "state"
    )
    job.run(finish=True)
    assert_rows_equal(
        job.read("comments"),
        run_duckdb_query(sample_folder, threads_sql.STREAM_DEDUP_COMMENTS_SQL),
    )
    with pytest.raises(FileExistsError):
        CommentDeduplicator(
            spark, sample_folder, tmp_path / "output", tmp_path / "other state"
        ).run()


def comment(created_at, arrived_at, msg_id, comment_id):
    return make_event(created_at, arrived_at, msg_id=msg_id, comment_id=comment_id)


def test_streaming_dedup_keeps_earliest_version_and_records_late_rows(spark, tmp_path):
    job = CommentDeduplicator(spark, tmp_path, tmp_path / "output", tmp_path / "state")
    append_rows(tmp_path, "comment_events", [comment(100, 101, msg_id=1, comment_id=7)])
    append_rows(tmp_path, "comment_events", [comment(90, 390, msg_id=2, comment_id=7)])
    append_rows(
        tmp_path, "comment_events", [comment(5000, 5001, msg_id=3, comment_id=7)]
    )
    query = job.start("100 milliseconds", max_files=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.read("comments").select("msg_id"), [(2,)])

    append_rows(tmp_path, "comment_events", [comment(200, 201, msg_id=4, comment_id=8)])
    append_rows(
        tmp_path, "comment_events", [comment(6000, 6001, msg_id=5, comment_id=9)]
    )
    job.run(finish=True, max_files=1)
    append_rows(
        tmp_path, "comment_events", [comment(7000, 7001, msg_id=6, comment_id=10)]
    )
    job.run(finish=True)
    assert_rows_equal(job.read("comments").select("msg_id"), [(2,), (5,)])
    assert_rows_equal(
        job.read("late").select("msg_id", "reason"), [(4, "closed"), (6, "closed")]
    )


def test_ingestion_is_exactly_once_after_crashes_and_quarantines_raw_payloads(
    spark, odd_folder, saboteur, tmp_path
):
    ingest = TopicIngest(spark, tmp_path / "output", tmp_path / "state")
    feed = Capture(spark, tmp_path / "input")
    for batch_id, batch in enumerate(
        split_into_uneven_batches(odd_folder, "topic_messages")
    ):
        append_parquet_file(tmp_path / "input", "topic_messages", batch)
        if batch_id % 2 == 0:
            assert saboteur.kill_and_rerun(
                tmp_path, batch_id + 1, lambda: ingest.run(feed)
            )
    assert_rows_equal(
        ingest.summary(), run_duckdb_query(odd_folder, topics_sql.INGEST_TOPICS_SQL)
    )
    quarantined = to_multiset(
        ingest.table("quarantine").read().select("msg_id", "payload")
    )
    assert quarantined <= to_multiset(
        run_duckdb_query(odd_folder, "SELECT msg_id, payload FROM topic_messages")
    )
