"""When continuous jobs may go on: after every file, every shard, and by the marks of quiet topics.

The messages are made up for the tests.
"""

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from tests.support import append_rows, assert_rows_equal, epoch_to_datetime
from threadpulse.functions.time import is_late
from threadpulse.jobs import publishing
from threadpulse.operators.outliers import Detector
from threadpulse.sources.feeds import Capture
from threadpulse.sources.tables import EVENT_TABLES, Tables
from threadpulse.streaming import monitors
from threadpulse.streaming.clock import Clock
from threadpulse.streaming.ingest import TopicIngest
from threadpulse.streaming.post_stats import PostStats
from threadpulse.streaming.released import WatermarkedPostStats
from threadpulse.streaming.threads import CommentDeduplicator
from threadpulse.streaming.unusual_activity import UnusualActivity
from threadpulse.streaming.who_to_follow import WhoToFollow

SHARDS = [("posts", 0), ("comments", 0), ("likes", 0), ("likes", 1)]


def post(ts, post_id=1, person=1, text="two words", forum=1):
    return f"{post_id}|{person}|{epoch_to_datetime(ts).isoformat()}||10.0.0.1|||{text}||{forum}|1"


def comment(ts, comment_id=1, post_id=1, person=1):
    return f"{comment_id}|{person}|{epoch_to_datetime(ts).isoformat()}|10.0.0.1|Opera|hello|{post_id}||1"


def like(ts, post_id=1, person=1):
    return f"{person}|{post_id}|{epoch_to_datetime(ts).isoformat()}"


def marks(ts, shards=SHARDS):
    return [(*shard, ts, f"Watermark|{ts}") for shard in shards]


def deliver(folder, messages):
    """Messages are (topic, shard, arrival, payload)."""
    names = ("topic", "shard", "arrived_at", "payload", "msg_id")
    rows = [
        dict(zip(names, (*envelope, text.encode(), envelope[-1])))
        for *envelope, text in messages
    ]
    append_rows(folder, "topic_messages", rows)


def test_the_frontier_is_that_of_the_slowest_shard():
    arrivals = {("post", None): 5000, ("like", 0): 4000, ("like", 1): 910}
    assert Clock(arrivals).frontier(["post", "like"]) == 910
    assert Clock(arrivals).frontier(["post", "comment"]) is None
    assert Clock(arrivals).expecting([("like", 2)]).frontier(["like"]) is None
    assert Clock(arrivals, {("like", 0): 600}).frontier(["like"]) is None
    assert (
        Clock(arrivals, {("like", 0): 600, ("like", 1): 900}).frontier(["post", "like"])
        == 600
    )
    assert (
        Clock(arrivals, {("like", 0): 9999, ("like", 1): 9999}).frontier(["like"])
        == 910
    )
    settled = [
        Clock(origin=10).settling(horizon).settled_before
        for horizon in (9, 10, 609, 610)
    ]
    assert settled == [Clock().settled_before, 10, 310, 610]


@pytest.fixture(scope="module")
def capped_jobs(spark, odd_folder, tmp_path_factory):
    """The three jobs under several limits, over published and ingested topics whose files overlap in time."""
    folder = tmp_path_factory.mktemp("capped")
    rng = random.Random(0)
    times = range(0, 100_000, 250)
    texts = [
        (
            " ".join(rng.choices("abcdefgh", k=4))
            if n % 97
            else " ".join("abcdefghijklmnopqr")
        )
        for n in range(400)
    ]
    lines = {
        "posts": [post(ts, n, n % 9, texts[n], n % 4) for n, ts in enumerate(times)],
        "comments": [
            comment(ts, n, rng.randint(0, n), n % 7) for n, ts in enumerate(times)
        ],
        "likes": [like(ts, rng.randint(0, n), n % 5) for n, ts in enumerate(times)],
    }
    for section in ("streams", "tables"):
        (folder / section).mkdir()
    for name, content in lines.items():
        (folder / "streams" / name).write_text("\n".join(["header", *content]))
    publishing.publish_topics(spark, folder, folder, shards=3)
    messages = Capture(spark, folder / "published", max_files=3)
    TopicIngest(spark, folder / "events", folder / "ingest").run(messages)
    archive = Tables(spark, odd_folder)
    options = {
        PostStats: {},
        WhoToFollow: {"people": archive.read("watchlist"), "graph": archive.graph()},
        UnusualActivity: {"detector": Detector(min_points=100, percentile=0.9)},
    }

    def run(job_type, max_files):
        work = folder / f"{job_type.__name__}-{max_files}"
        job = job_type(
            spark,
            folder / "events",
            work / "output",
            work / "state",
            **options[job_type],
        )
        job.run(finish=True, max_files=max_files)
        return job

    with ThreadPoolExecutor(9) as pool:
        return {
            case: pool.submit(run, *case) for case in product(options, (1, 2, None))
        }


@pytest.mark.parametrize("max_files", [1, 2])
@pytest.mark.parametrize(
    ("job_type", "table"),
    [
        (PostStats, "counts"),
        (PostStats, "engaged"),
        (WhoToFollow, "recommendations"),
        (UnusualActivity, "plots"),
    ],
)
def test_a_limit_on_files_changes_no_report(capped_jobs, job_type, table, max_files):
    capped, whole = (
        capped_jobs[job_type, limit].result() for limit in (max_files, None)
    )
    assert capped.output_log("late").last_number() >= 2 and whole.read(table).count()
    assert_rows_equal(capped.read("late"), [])
    assert_rows_equal(capped.read(table), whole.read(table))


def test_a_quiet_topic_holds_nothing_back_and_a_lagging_shard_loses_nothing(
    spark, tmp_path
):
    ingest = TopicIngest(spark, tmp_path / "events", tmp_path / "ingest")
    job = PostStats(spark, tmp_path / "events", tmp_path / "output", tmp_path / "state")

    def after(messages):
        deliver(tmp_path, messages)
        ingest.run(Capture(spark, tmp_path, SHARDS))
        job.run()
        return job.read("engaged")

    events = [
        ("posts", 0, 0, post(0)),
        ("comments", 0, 10, comment(10)),
        ("likes", 0, 9000, like(9000)),
    ]
    assert_rows_equal(
        after([*events, *marks(9000, SHARDS[:3]), *marks(4200, SHARDS[3:])]),
        [(3900, 1, 1)],
    )
    assert_rows_equal(
        after([("likes", 1, 4300, like(4300, person=2)), *marks(9000)]),
        [(3900, 1, 1), (7500, 1, 2)],
    )
    assert_rows_equal(job.read("late"), [])


def test_a_micro_batch_in_which_no_tick_closes_takes_no_step(spark, tmp_path):
    job = CommentDeduplicator(spark, tmp_path, tmp_path / "output", tmp_path / "state")
    for number, ts in enumerate([0, 610, 700, 899, 900]):
        append_rows(
            tmp_path,
            "comment_events",
            [{"msg_id": ts, "comment_id": number, "created_at": ts, "arrived_at": ts}],
        )
        job.run()
    assert job.output_log("comments").numbers() == [0, 1, 4]
    job.run(finish=True)
    assert job.read("comments").count() == 5


def test_marks_alone_release_reports_and_decide_what_is_missed(spark, tmp_path):
    def after(messages):
        deliver(tmp_path, messages)
        job = WatermarkedPostStats(
            spark,
            Capture(spark, tmp_path, SHARDS),
            tmp_path / "output",
            tmp_path / "state",
        )
        job.run()
        return job

    slow = [
        ("posts", 0, 0, post(0)),
        ("comments", 0, 2000, comment(10)),
        ("likes", 0, 5, "damaged"),
    ]
    assert_rows_equal(after([*slow, *marks(2400, SHARDS[:3])]).summary(), [])

    with_the_mark = comment(20, 2)
    missed = comment(2099, 3)
    just_in_time = comment(2100, 4)
    arrivals = [
        ("comments", 0, at, line)
        for at, line in enumerate([with_the_mark, missed, just_in_time], 2400)
    ]
    job = after([*arrivals, *marks(2400, SHARDS[3:])])
    assert_rows_equal(job.summary(), [("counts", 2100, 2400, 1, 2, 0, None)])

    job = after(
        [
            ("likes", 1, 2500, like(0)),
            ("posts", 0, 2600, "Watermark|7"),
            *marks(5000),
            *marks(90_000),
        ]
    )
    summary = job.summary()
    later = [
        ("counts", 3900, 5000, 1, 3, 0, None),
        ("engaged", 3900, 5000, 1, None, None, 1),
    ]
    assert_rows_equal(summary.where("report_ts = 3900"), later)
    assert summary.selectExpr("max(report_ts)", "max(released_ts)").first() == (
        43_500,
        90_000,
    )
    assert_rows_equal(
        job.read("late").select("content", "reason"),
        [("hello", "missed"), (None, "missed")],
    )
    assert_rows_equal(
        job.read("quarantine").select("payload", "reason"),
        [(b"damaged", "too_few_fields")],
    )


def test_finished_traffic_counts_every_on_time_event_even_if_a_stream_is_empty(
    spark, odd_folder, tmp_path
):
    archive, expected = Tables(spark, odd_folder), []
    append_rows(tmp_path, "comment_events", [])
    for event_type in ("post", "like"):
        rows = archive.read(EVENT_TABLES[event_type])
        rows.write.parquet(
            Tables(spark, tmp_path).location(EVENT_TABLES[event_type]).path
        )
        expected.append((event_type, rows.where(~is_late()).count()))
    for finish, totals in ((False, []), (True, expected), (True, expected)):
        windows = monitors.count_traffic(
            spark, tmp_path, tmp_path / "output", tmp_path / "state", finish
        )
        assert_rows_equal(windows.groupBy("event_type").sum("n_events"), totals)
