"""Tests for typed event deliveries: atomic and idempotent commits, expected shards, and producer watermarks."""

import pytest

from tests.support import Crash, append_rows, assert_rows_equal, run_duckdb_query
from threadpulse import cli
from threadpulse.plans import traffic_sql
from threadpulse.sources.deliveries import Deliveries
from threadpulse.sources.roster import build_uniform_shard_set
from threadpulse.sources.tables import EVENT_TABLES, Tables
from threadpulse.storage import keyed
from threadpulse.storage.manifest import Manifest
from threadpulse.storage.scratch import create_literal_df
from threadpulse.streaming.ordering import EventOrderer
from threadpulse.streaming.settled import SettledStream, Step
from threadpulse.streaming.threads import POSTS_STATE


class PostTimesJob(SettledStream):
    inputs = {"post": ()}

    def process(self, step: Step) -> None:
        step.publish("times", step.settled.select("ts"))

    def caught_up(self) -> list[int]:
        self.run()
        return sorted(row.ts for row in self.read("times").collect())


class DeduplicatedPostTimesJob(PostTimesJob):
    inputs = {"post": ("msg_id", "post_id")}

    def process(self, step: Step) -> None:
        step.publish(
            "times",
            step.remember(POSTS_STATE, step.first_seen(POSTS_STATE)).select("ts"),
        )


def events(spark, *timestamps, shard="NULL"):
    df = create_literal_df(spark, [(ts,) for ts in timestamps], "post_id bigint")
    return df.selectExpr(
        "post_id",
        "timestamp_seconds(post_id) AS created_at",
        "created_at AS arrived_at",
        f"int({shard}) AS shard",
    )


@pytest.fixture
def job(spark, tmp_path) -> PostTimesJob:
    return PostTimesJob(spark, tmp_path / "in", tmp_path / "out", tmp_path / "state")


def test_job_waits_for_idle_shard_until_events_or_watermark_arrive(spark, job):
    writer = Deliveries(spark, job.tables.folder, build_uniform_shard_set(2))
    writer.deliver(0, {"post": events(spark, 0, 5000, shard=0)})
    assert job.caught_up() == [] and job.silent_shards() == [("post", 1)]
    Deliveries(spark, job.tables.folder).deliver(
        1, {"post": events(spark, 10, 1000, shard=1)}
    )
    assert job.caught_up() == [0, 10]
    writer.deliver(2, {}, complete_before=9000)
    assert job.caught_up() == [0, 10, 1000, 5000]
    assert_rows_equal(job.read("late"), [])


def test_watermark_violations_are_counted_and_dropped_rows_are_reported(spark, job):
    writer = Deliveries(spark, job.tables.folder, ordered=False)
    writer.deliver(0, {"post": events(spark, 0, 3000)}, complete_before=2000)
    writer.deliver(1, {"post": events(spark, 100, 1999, 2000)}, complete_before=50)
    job.run(max_files=1)
    assert_rows_equal(
        writer.ledger(),
        [(0, "post", 2, 0, 3000, 0, 2000), (1, "post", 3, 100, 2000, 2, 2000)],
    )
    assert_rows_equal(job.read("late").select("post_id", "reason"), [(100, "closed")])


def test_unused_columns_are_stored_only_for_late_rows(spark, job):
    posts_df = events(spark, 0, 1000).selectExpr(
        "post_id",
        "created_at",
        "timestamp_seconds(1000) AS arrived_at",
        "string(post_id) AS content",
    )
    Deliveries(spark, job.tables.folder).deliver(
        0, {"post": posts_df}, complete_before=9000
    )
    assert job.caught_up() == [1000]
    assert_rows_equal(
        job.read("late").select("post_id", "content", "reason"), [(0, "0", "delay")]
    )
    assert not {"post_id", "content", "tags"} & set(
        (job.state / "arrivals/batch=0/rows").read_table().columns
    )


def test_lookups_are_prefiltered_only_when_step_is_smaller_than_state(
    spark, tmp_path, monkeypatch
):
    prefiltered, prefilter = [], keyed.prefilter
    monkeypatch.setattr(keyed, "SMALL_BYTES", 0)
    monkeypatch.setattr(
        keyed,
        "prefilter",
        lambda *args: prefiltered.append(delivery_no) or prefilter(*args),
    )
    job = DeduplicatedPostTimesJob(
        spark, tmp_path / "in", tmp_path / "out", tmp_path / "state"
    )
    writer = Deliveries(spark, job.tables.folder)
    ts_ranges = [range(9000), range(10_000, 19_000), range(20_000, 20_002)]
    for delivery_no, ts_range in enumerate(ts_ranges):
        posts_df = events(spark, *ts_range)
        posts_df = posts_df.withColumn("post_id", posts_df.post_id % 20_001)
        writer.deliver(
            delivery_no, {"post": posts_df}, complete_before=10_000 * (delivery_no + 1)
        )
        actual = job.caught_up()
    assert actual == [*ts_ranges[0], *ts_ranges[1], 20_000] and prefiltered == [2]


def test_overlapping_deliveries_match_batch_result(spark, sample_folder, tmp_path):
    reader = Tables(spark, sample_folder)
    writer = Deliveries(spark, tmp_path / "in", ordered=False)
    for delivery_no in range(2):
        predicate = f"pmod(hash(arrived_at), 2) = {delivery_no}"
        writer.deliver(
            delivery_no,
            {
                kind: reader.read(name).where(predicate)
                for kind, name in EVENT_TABLES.items()
            },
        )
    job = EventOrderer(spark, tmp_path / "in", tmp_path / "out", tmp_path / "state")
    job.run(finish=True, max_files=1)
    assert_rows_equal(
        job.read("events"),
        run_duckdb_query(sample_folder, traffic_sql.STREAM_ORDERED_EVENTS_SQL),
    )
    assert not list(tmp_path.glob("state/arrivals/*/files"))


def test_delivery_commit_is_atomic_and_idempotent(spark, job, monkeypatch):
    def crash(*_, **__):
        raise Crash

    writer = Deliveries(spark, job.tables.folder)
    writer.deliver(0, {"post": events(spark, 0)}, complete_before=1000)
    second_delivery = {"post": events(spark, 1000), "like": events(spark, 1001, 1001)}
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Manifest, "add", crash)
        writer.deliver(1, second_delivery, complete_before=9000)
    assert job.caught_up() == [0]
    assert [
        writer.deliver(1, second_delivery, complete_before=9000) for _ in range(2)
    ] == [True, False]
    assert job.caught_up() == [0, 1000]
    counts_df = writer.ledger().select("delivery_no", "event_type", "n_events")
    assert_rows_equal(counts_df, [(0, "post", 1), (1, "post", 1), (1, "like", 2)])
    assert writer.tables.read("like_events").count() == 2


def test_writer_rejects_invalid_input_before_committing(spark, tmp_path):
    writer = Deliveries(spark, tmp_path / "in")
    with pytest.raises(ValueError, match="number 0, not 1"):
        writer.deliver(1, {})
    with pytest.raises(ValueError, match="unknown event types"):
        writer.deliver(0, {"posts": events(spark, 0)})
    with pytest.raises(ValueError, match="needs created_at and arrived_at"):
        writer.deliver(0, {"post": events(spark, 0).drop("arrived_at")})
    with pytest.raises(ValueError, match="other shards"):
        Deliveries(spark, tmp_path / "in", build_uniform_shard_set(2))
    append_rows(tmp_path / "plain", "like_events", [])
    with pytest.raises(FileExistsError, match="another writer"):
        Deliveries(spark, tmp_path / "plain")
    assert writer.commits.count() == 0


def test_deliver_command_commits_tables_present_in_input_folder(
    spark, tmp_path, capsys
):
    append_rows(
        tmp_path / "new",
        "like_events",
        [{"post_id": 1, "created_at": 5, "arrived_at": 7.5}],
    )
    args = [
        "deliver",
        f"--input={tmp_path / 'new'}",
        f"--output={tmp_path / 'in'}",
        "--number=0",
    ]
    for _ in range(2):
        cli.main([*args, "--complete-before=60"], spark)
    assert capsys.readouterr().out.splitlines() == [
        "delivery 0 committed",
        "delivery 0 was committed before",
    ]
    assert_rows_equal(
        Deliveries(spark, tmp_path / "in").ledger(), [(0, "like", 1, 7, 7, 0, 60)]
    )
