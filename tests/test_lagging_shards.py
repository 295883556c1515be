"""Tests for the impact of lagging or permanently idle shards on streaming jobs. All events are synthetic."""

from pathlib import Path

import pytest

from tests.support import assert_rows_equal
from tests.test_stream_clock import SHARDS, comment, deliver, like, marks, post
from threadpulse import cli
from threadpulse.sources.deliveries import Deliveries
from threadpulse.sources.feeds import Capture
from threadpulse.sources.roster import to_shard_set, write_shard_set
from threadpulse.storage.location import Location
from threadpulse.streaming.released import WatermarkedPostStats
from threadpulse.streaming.settled import Step
from threadpulse.streaming.threads import CommentDeduplicator

HOUR = 3600


class SpyDeduplicator(CommentDeduplicator):
    """Deduplicator that records which stored micro-batches the latest step read."""

    def process(self, step: Step) -> None:
        self.batches_read = {
            Path(file).parents[1].name for file in step.settled.inputFiles()
        }
        super().process(step)


class TwoShardHarness:
    """Test harness with a two-shard comment producer and a job that consumes its output."""

    def __init__(self, spark, folder):
        self.writer = Deliveries(
            spark, folder / "events", [("comments", 0), ("comments", 1)]
        )
        self.job = SpyDeduplicator(
            spark, folder / "events", folder / "output", folder / "state"
        )

    def send(self, shard, timestamps):
        comments_df = self.job.spark.range(
            timestamps.start, timestamps.stop, timestamps.step, 1
        ).selectExpr(
            *(f"2 * id + {shard} AS {name}" for name in ("msg_id", "comment_id")),
            *(
                f"timestamp_seconds(id) AS {name}"
                for name in ("created_at", "arrived_at")
            ),
            f"{shard} AS shard",
        )
        self.writer.deliver(self.writer.commits.count(), {"comment": comments_df})

    def assert_published(self, *timestamps):
        assert_rows_equal(
            self.job.read("comments").select("ts"), [(ts,) for ts in timestamps]
        )


def minute_timestamps(start_hour, stop_hour):
    return range(start_hour * HOUR, stop_hour * HOUR, 60)


def test_buffered_events_are_written_once_and_read_only_when_finalized(spark, tmp_path):
    harness = TwoShardHarness(spark, tmp_path)
    for hour in range(4):
        harness.send(0, minute_timestamps(hour, hour + 1))
    harness.send(1, minute_timestamps(0, 2))
    harness.job.run(max_files=1)
    assert harness.job.batches_read == {"batch=0", "batch=1", "batch=4"}

    harness.send(1, minute_timestamps(2, 3))
    harness.job.run()
    assert harness.job.batches_read == {"batch=1", "batch=2", "batch=4", "batch=5"}
    assert harness.job.obsolete_state() == [f"{tmp_path}/state/arrivals/batch=0"]

    harness.job.run(finish=True)
    harness.assert_published(*minute_timestamps(0, 4), *minute_timestamps(0, 3))
    stored_df = spark.read.parquet(
        *map(str, tmp_path.glob("state/arrivals/batch=*/rows"))
    )
    assert_rows_equal(
        stored_df.groupBy("event_type").count(), [("comment", 7 * 60), ("end", 1)]
    )


def test_running_job_advances_without_retired_shard_and_loses_no_rows_if_shard_resumes(
    spark, tmp_path
):
    harness = TwoShardHarness(spark, tmp_path)
    job = harness.job
    harness.send(0, minute_timestamps(0, 1))
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.shard_times() == {("comment", 0): 3540, ("comment", 1): None}
        for invalid_shards in ([("comment", 2)], job.shard_times()):
            with pytest.raises(ValueError, match="awaited shards"):
                job.retire(invalid_shards)
        harness.assert_published()
        job.retire(job.silent_shards())
        query.processAllAvailable()
    finally:
        query.stop()
    harness.assert_published(*range(0, 3000, 60))

    job.retire([("comment", 1)])
    harness.send(1, range(2999, 3001))
    job.run(finish=True)
    assert job.shard_times() == {("comment", 0): 3540}
    harness.assert_published(*minute_timestamps(0, 1), 3000)
    assert_rows_equal(
        job.read("late").selectExpr("unix_seconds(created_at)", "reason"),
        [(2999, "closed")],
    )


@pytest.mark.parametrize(
    "last_words", [[], marks(600, SHARDS[3:])], ids=["never spoke", "fell silent"]
)
def test_retiring_shard_emits_reports_blocked_on_its_watermarks(
    spark, tmp_path, last_words
):
    write_shard_set(Location(spark, tmp_path), to_shard_set(SHARDS))
    job = WatermarkedPostStats(
        spark, Capture(spark, tmp_path), tmp_path / "output", tmp_path / "state"
    )

    def run_release(*options):
        path_args = (
            f"--capture={tmp_path}",
            f"--output={job.output}",
            f"--state={job.state}",
        )
        cli.main(["release", *path_args, *options], spark)
        return job.summary()

    events = [("posts", 0, 0, post(0)), ("comments", 0, 20, comment(10))]
    deliver(tmp_path, [*events, *last_words, *marks(2400, SHARDS[:3])])
    assert_rows_equal(run_release(), [])
    first_report = ("counts", 2100, 2400, 1, 1, 0, None)
    assert_rows_equal(run_release("--retire", "likes:1"), [first_report])

    late_like = ("likes", 1, 2500, like(2099, person=2))
    on_time_like = ("likes", 1, 2501, like(2100, person=3))
    deliver(tmp_path, [late_like, on_time_like, *marks(5000, SHARDS[:3])])
    later_reports = [
        ("counts", 3900, 5000, 1, 1, 0, None),
        ("engaged", 3900, 5000, 1, None, None, 2),
    ]
    assert_rows_equal(run_release(), [first_report, *later_reports])
    assert_rows_equal(job.read("late").select("person_id", "reason"), [(2, "missed")])
