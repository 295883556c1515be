"""Tests that results are independent of micro-batch size limits and input file layout. All messages are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import append_rows, assert_rows_equal, run_duckdb_query
from tests.test_stream_clock import SHARDS, comment, like, post
from threadpulse import cli
from threadpulse.functions.time import DISTANT_PAST
from threadpulse.plans import topics_sql
from threadpulse.sources.feeds import (
    ALL_READ,
    Capture,
    IngestedEventFeed,
    BatchMetadata,
)
from threadpulse.sources.roster import (
    to_shard_set,
    write_shard_set,
    build_uniform_shard_set,
)
from threadpulse.sources.tables import Tables
from threadpulse.storage.location import Location
from threadpulse.streaming.arrival_order import compute_low_watermark
from threadpulse.streaming.ingest import TopicIngest
from threadpulse.streaming.post_stats import PostStats
from threadpulse.streaming.released import WatermarkedPostStats

# Arrival time shared by the last watermarks for 6000 and a like whose event time is behind those watermarks.
BURST_TS = 6000


def generate_messages():
    rng = random.Random(0)
    rows = [("posts", 0, 1, post(0, 0)), ("likes", 1, BURST_TS, like(5500, 0, 99))]
    rows += [
        (*shard, ts, f"Watermark|{ts}")
        for ts in range(600, 12_001, 600)
        for shard in SHARDS
    ]
    for n, ts in enumerate(range(10, 11_000, 110), 1):
        events = [
            post(ts, n),
            comment(ts, n, rng.randrange(n), n % 7),
            *(like(ts, rng.randrange(n), n % 5),) * 2,
        ]
        rows += [
            (*shard, ts + rng.choice([1.5, 150.5, 299.5, 900.5]), line)
            for shard, line in zip(SHARDS, events)
        ]
    columns = ("topic", "shard", "arrived_at", "payload", "msg_id")
    rows.sort(key=lambda row: row[2])
    return [
        dict(zip(columns, (*envelope, payload.encode(), n)))
        for n, (*envelope, payload) in enumerate(rows)
    ]


MESSAGES = generate_messages()

# Each layout maps a message to a file index. Files are delivered in index order.
SHARD_LAYOUTS = {
    "overlapping": lambda row: (
        0 if row["payload"].startswith(b"W") else row["msg_id"] % 3
    ),
    "shard by shard": lambda row: (
        2 if row["shard"] else int(row["topic"] == "comments")
    ),
    "split instant": lambda row: int(
        (row["arrived_at"], row["payload"][:1] != b"W") > (BURST_TS, False)
    ),
    "newest first": lambda row: int(row["arrived_at"] < 5000),
}


def deliveries(folder, layout):
    """Simulate a publisher by writing the shard set and one file of the layout at a time, yielding each file index."""
    for file_index in sorted(set(map(SHARD_LAYOUTS[layout], MESSAGES))):
        append_rows(
            folder.path,
            "topic_messages",
            [row for row in MESSAGES if SHARD_LAYOUTS[layout](row) == file_index],
        )
        (folder / "topic_messages.parquet").date_in_name_order("part-*")
        write_shard_set(folder, to_shard_set(SHARDS))
        yield file_index


def command(folder, *args, **paths):
    cli.main(
        [*args, *(f"--{name}={folder / path}" for name, path in paths.items())],
        folder.spark,
    )


def release_under_a_limit(folder, layout):
    list(deliveries(folder / "in", layout))
    command(
        folder, "release", "--max-bytes=1", capture="in", output="out", state="state"
    )


def release_after_each_delivery(folder, layout):
    """Run `release --live` after each delivery, then run without `--live` after a final empty delivery."""
    for _ in deliveries(folder / "in", layout):
        command(folder, "release", "--live", capture="in", output="out", state="state")
    append_rows((folder / "in").path, "topic_messages", [])
    command(folder, "release", capture="in", output="out", state="state")


def ingest_under_a_limit(folder, layout):
    """Ingest with a byte limit, then process one commit at a time to simulate a job running alongside ingestion."""
    list(deliveries(folder / "in", layout))
    command(
        folder, "ingest", "--max-bytes=1", capture="in", output="events", state="ingest"
    )
    command(
        folder,
        "stream",
        "post-stats",
        "--max-files=1",
        "--finish",
        input="events",
        output="out",
        state="state",
    )


def ingest_after_each_delivery(folder, layout):
    for file_index in deliveries(folder / "in", layout):
        command(folder, "ingest", capture="in", output="events", state="ingest")
        PostStats(
            folder.spark, folder / "events", folder / "out", folder / "state"
        ).run(finish=file_index == 2)


RELEASE_CASES = [
    *((release_under_a_limit, layout) for layout in SHARD_LAYOUTS),
    (release_after_each_delivery, "split instant"),
]
INGESTION_CASES = [
    (ingest_under_a_limit, "overlapping"),
    (ingest_after_each_delivery, "shard by shard"),
]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    def run_case(scenario, layout, folder):
        scenario(folder, layout)
        return folder

    with ThreadPoolExecutor(8) as pool:
        folders = {
            case: Location(spark, tmp_path_factory.mktemp("feed"))
            for case in RELEASE_CASES + INGESTION_CASES
        }
        return {
            case: pool.submit(run_case, *case, folder)
            for case, folder in folders.items()
        }


@pytest.mark.parametrize(("how", "layout"), RELEASE_CASES)
def test_reports_and_missed_events_are_independent_of_batch_boundaries(
    spark, finished, how, layout
):
    folder = finished[how, layout].result()
    job = WatermarkedPostStats(
        spark, Capture(spark, folder / "in"), folder / "out", folder / "state"
    )
    assert job.output_log("late").last_number() >= 1
    assert_rows_equal(
        job.summary(),
        run_duckdb_query(str(folder / "in"), topics_sql.RELEASE_REPORTS_ON_MARKS_SQL),
    )
    expected_missed = run_duckdb_query(
        str(folder / "in"),
        f"SELECT msg_id, 'missed' FROM ({topics_sql.MISSED_EVENTS_SQL})",
    )
    assert expected_missed.num_rows > 50
    assert_rows_equal(job.read("late").select("msg_id", "reason"), expected_missed)


@pytest.mark.parametrize(("how", "layout"), INGESTION_CASES)
def test_downstream_job_drops_no_events_with_batch_limit_or_lagging_shard(
    spark, finished, how, layout
):
    folder = finished[how, layout].result()
    job = PostStats(spark, folder / "events", folder / "out", folder / "state")
    assert job.output_log("late").last_number() >= 2
    assert_rows_equal(job.read("late"), [])
    assert_rows_equal(
        job.reports(),
        run_duckdb_query(str(folder / "in"), topics_sql.POST_STATS_FROM_TOPICS_SQL),
    )


def test_micro_batch_lists_only_its_own_commit_partitions(spark, finished, tmp_path):
    folder = finished[INGESTION_CASES[0]].result()
    feed, first_path, second_path = IngestedEventFeed(
        Tables(spark, folder / "events"), ["like"]
    ), *map(tmp_path.joinpath, "ab")
    feed.rows(
        spark.range(2).toDF("number"), BatchMetadata(None, Location(spark, first_path))
    )
    batch_df = feed.rows(
        spark.range(2, 3).toDF("number"),
        BatchMetadata(Location(spark, first_path), Location(spark, second_path)),
    )
    assert {file.split("/")[-2] for file in batch_df.inputFiles()} == {"batch=2"}


def test_default_shards_are_awaited_and_reported_when_shard_set_is_missing(
    spark, tmp_path, capsys
):
    append_rows(tmp_path, "topic_messages", MESSAGES)
    assert Capture(spark, tmp_path).roster() == build_uniform_shard_set(4)
    TopicIngest(spark, tmp_path / "events", tmp_path / "ingest").run(
        Capture(spark, tmp_path)
    )
    command(
        Location(spark, tmp_path),
        "stream",
        "unusual-activity",
        input="events",
        output="out",
        state="state",
    )
    assert sorted(capsys.readouterr().out.splitlines()) == [
        f"waiting for post, shard {n}" for n in (1, 2, 3)
    ]


@pytest.mark.parametrize(
    ("newest", "unread_from", "complete", "expected"),
    [
        ([50], ALL_READ, True, DISTANT_PAST),
        ([50, 80], ALL_READ, True, 81),
        ([50, 80], 60, True, 60),
        ([50, 80], None, True, 50),
        ([50, 80], ALL_READ, False, 50),
        ([50, 80], 20, False, 20),
    ],
)
def test_compute_low_watermark(newest, unread_from, complete, expected):
    assert (
        compute_low_watermark(
            dict(zip(SHARDS, newest)), to_shard_set(SHARDS[:2]), unread_from, complete
        )
        == expected
    )
