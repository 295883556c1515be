"""Tests for publishing to brokers and reading by offset. All event lines are synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests import kafka_double
from tests.support import (
    Crash,
    append_rows,
    assert_rows_equal,
    to_multiset,
    run_duckdb_query,
)
from tests.test_feeds import MESSAGES
from tests.test_stream_clock import SHARDS, comment, like, post
from threadpulse import cli
from threadpulse.jobs import publishing
from threadpulse.jobs.catch_up import CatchUpJob
from threadpulse.plans import topics_sql
from threadpulse.sources import topics
from threadpulse.sources.brokers import Kafka, FileBroker
from threadpulse.sources.feeds import FileBrokerFeed
from threadpulse.sources.roster import from_rows, to_shard_set, build_uniform_shard_set
from threadpulse.sources.tables import EVENT_TABLES, Tables
from threadpulse.storage.location import Location
from threadpulse.storage.scratch import create_literal_df
from threadpulse.streaming.ingest import TopicIngest
from threadpulse.streaming.post_stats import PostStats


def run_and_crash_before_move(path_suffix, run_job):
    """Run the job and inject a crash just before a rename whose target ends with ``path_suffix``."""
    original_rename = Location.rename

    def rename_or_crash(source, target):
        if target.path.endswith(path_suffix):
            raise Crash
        original_rename(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Location, "rename", rename_or_crash)
        run_job()


@pytest.fixture(scope="module")
def resumed_send(spark, tmp_path_factory):
    """Complete a three-part send that crashes after the broker commits part two and again before it commits part three."""
    data_dir = tmp_path_factory.mktemp("send")
    for subdir in ("streams", "tables"):
        (data_dir / subdir).mkdir()
    for name, make_line in {"posts": post, "comments": comment, "likes": like}.items():
        (data_dir / "streams" / name).write_text(
            "\n".join(["header", *(make_line(100 * n, n) for n in range(30))])
        )

    def send():
        return publishing.send_records(
            spark, data_dir, data_dir / "out", shards=2, part_records=50
        )

    run_and_crash_before_move("ledger/000000000001.json", send)
    run_and_crash_before_move("commits/000000000003.json", send)
    assert send() == {"posts": 30, "comments": 30, "likes": 30}
    return data_dir / "out"


def test_send_resumes_after_crash_and_records_are_read_exactly_once(
    spark, resumed_send
):
    broker = publishing.stand_in(spark, resumed_send)
    outbox = publishing.Outbox(spark, resumed_send)
    assert sum(broker.end_offsets().values()) == 5 * 48
    records_df = publishing.read_sent_records(spark, resumed_send).selectExpr(
        "topic", topics.RECORD_NO_EXPR
    )
    assert_rows_equal(
        records_df, [(topic, key) for topic in topics.EVENT_TYPES for key in range(48)]
    )
    ranges_df = (
        outbox.sent_ranges()
        .groupBy("part")
        .agg({"first_key": "min", "last_key": "max", "n_records": "sum"})
    )
    result_df = ranges_df.select(
        "part", "min(first_key)", "max(last_key)", "sum(n_records)"
    )
    assert_rows_equal(result_df, [(0, 0, 15, 48), (1, 16, 31, 48), (2, 32, 47, 48)])


def test_size_limited_batches_cover_all_shards_and_deduplicate_across_batches(
    spark, resumed_send, tmp_path
):
    ingest = TopicIngest(spark, tmp_path / "events", tmp_path / "state")
    ingest.run(FileBrokerFeed(publishing.stand_in(spark, resumed_send), max_bytes=1))
    watermarks_df = (
        spark.read.parquet(ingest.table("marks").folder.path)
        .select("batch", "topic", "shard")
        .distinct()
    )
    assert_rows_equal(
        watermarks_df,
        [
            (batch, *shard)
            for batch in (0, 1, 3)
            for shard in build_uniform_shard_set(2)
        ],
    )
    assert_rows_equal(
        ingest.summary().groupBy("outcome").sum("n_messages"),
        [("loaded", 90), ("mark", 54)],
    )


def test_offset_range_read_scans_only_matching_batches(spark, resumed_send):
    broker = publishing.stand_in(spark, resumed_send)
    start = {("likes", 0): 9, ("posts", 1): 15}
    stop = {("likes", 0): 11, ("posts", 1): 17, ("comments", 0): 0}
    records_df = broker.read(start, stop)
    assert_rows_equal(
        records_df[["topic", "partition", "offset"]],
        [(*s, n) for s in start for n in range(start[s], stop[s])],
    )
    assert {file.split("/")[-3] for file in records_df.inputFiles()} == {
        "batch=1",
        "batch=2",
    }
    assert_rows_equal(broker.read(stop, stop), [])


def test_deduplicates_only_within_same_send(spark):
    def make_records(send_id, first_offset, keys):
        rows = [
            (key, "likes", 0, None, str(offset).encode())
            for offset, key in enumerate(keys, first_offset)
        ]
        schema = "msg_id bigint, topic string, shard int, arrived_at timestamp, payload binary"
        return topics.to_kafka(
            create_literal_df(spark, rows, schema), send_id
        ).selectExpr("*", "bigint(string(value)) offset")

    records_df = (
        make_records("a", 0, [3, 4, 6, 4, 6, 8])
        .union(make_records("b", 6, [0, 4]))
        .union(make_records(None, 8, [4, 4]))
    )
    deduplicated_df, max_keys = topics.drop_resent_records(
        records_df, {("a", "likes", 0): 3, ("a", "likes", 1): 9}
    )
    assert_rows_equal(
        deduplicated_df.select("offset"),
        [(offset,) for offset in (1, 2, 5, 6, 7, 8, 9)],
    )
    assert max_keys == {
        ("a", "likes", 0): 8,
        ("a", "likes", 1): 9,
        ("b", "likes", 0): 4,
    }


def test_kafka_read_and_write_options(spark):
    broker = Kafka(spark, "broker.invalid:9092", to_shard_set(SHARDS))
    stream_options = broker.read_options(max_messages=500)
    assert (
        stream_options["subscribe"] == "comments,likes,posts"
        and stream_options["maxOffsetsPerTrigger"] == "500"
    )
    assert (
        stream_options["startingOffsets"] == "earliest"
        and "maxOffsetsPerTrigger" not in broker.read_options()
    )
    range_options = broker.range_options(
        {("likes", 1): 7}, {("likes", 0): 3, ("likes", 1): 9, ("posts", 0): 0}
    )
    assert (
        json.loads(range_options["assign"]) == {"likes": [0, 1], "posts": [0]}
        and "subscribe" not in range_options
    )
    assert json.loads(range_options["startingOffsets"]) == {
        "likes": {"0": 0, "1": 7},
        "posts": {"0": 0},
    }
    assert json.loads(range_options["endingOffsets"]) == {
        "likes": {"0": 3, "1": 9},
        "posts": {"0": 0},
    }
    for options in (stream_options, range_options):
        assert options["minPartitions"] == spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        assert (
            options["includeHeaders"] == "true"
            and options["kafka.bootstrap.servers"] == broker.servers
        )
    assert broker.write_options()["kafka.enable.idempotence"] == "true"


def test_catch_up_resumes_after_crash_and_emits_buffered_events_on_next_run(
    spark, tmp_path
):
    broker = FileBroker(spark, tmp_path / "broker", to_shard_set(SHARDS))
    job, single_run_job = (
        CatchUpJob(spark, broker, tmp_path / name / "out", tmp_path / name / "state")
        for name in "ab"
    )
    for name, rows in {"early": MESSAGES[:250], "later": MESSAGES[250:-12]}.items():
        append_rows(tmp_path / name, "topic_messages", rows)

    broker.append(
        topics.to_kafka(Tables(spark, tmp_path / "early").read("topic_messages"))
    )
    run_and_crash_before_move("like_events.parquet/batch=1", lambda: job.run(4))
    run_and_crash_before_move("steps/batch=3", lambda: job.run(9))
    job.run(9)
    assert_rows_equal(
        job.progress(),
        run_duckdb_query(tmp_path / "early", topics_sql.CATCH_UP_TOPICS_SQL),
    )
    buffered_likes = to_multiset(
        job.held().where("topic = 'likes'").select("shard", "msg_id")
    )

    broker.append(
        topics.to_kafka(Tables(spark, tmp_path / "later").read("topic_messages"))
    )
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda catch_up_job: catch_up_job.run(1), (job, single_run_job)))
    assert_rows_equal(
        job.progress().where("step_no = 5").drop("step_no"),
        single_run_job.progress().drop("step_no"),
    )
    for name in EVENT_TABLES.values():
        assert_rows_equal(job.table(name).read(), single_run_job.table(name).read())
    assert buffered_likes and buffered_likes <= to_multiset(
        job.table("like_events").read().select("shard", "msg_id")
    )
    with pytest.raises(FileExistsError):
        CatchUpJob(spark, broker, tmp_path / "a/out", tmp_path / "other state").run(1)


def test_catch_up_cli_drops_resent_records(spark, resumed_send, tmp_path):
    path_args = [
        f"--stand-in={resumed_send}",
        f"--output={tmp_path / 'out'}",
        f"--state={tmp_path / 'state'}",
    ]
    cli.main(["catch-up", "--steps=2", *path_args], spark)
    # The final watermark is 2400, so likes before 2100 are emitted.
    assert_rows_equal(
        Tables(spark, tmp_path / "out").read("like_events").select("post_id"),
        [(n,) for n in range(21)],
    )


def test_streaming_job_consumes_catch_up_output_incrementally(spark, tmp_path):
    """One shard lags with its watermark at 7200 while the other shards are far ahead."""
    backlog = [row for row in MESSAGES if not row["shard"] or row["arrived_at"] < 7500]
    append_rows(tmp_path / "in", "topic_messages", backlog)
    broker = FileBroker(spark, tmp_path / "broker", to_shard_set(SHARDS))
    broker.append(
        topics.to_kafka(Tables(spark, tmp_path / "in").read("topic_messages"))
    )
    CatchUpJob(spark, broker, tmp_path / "events", tmp_path / "catch-up").run(2)
    job = PostStats(spark, tmp_path / "events", tmp_path / "out", tmp_path / "state")
    job.run(max_files=1)
    assert job.output_log("counts").numbers() == [0, 1]
    assert_rows_equal(job.read("late").where("reason <> 'delay'"), [])
    finalized_reports_sql = (
        f"FROM ({topics_sql.POST_STATS_FROM_TOPICS_SQL}) WHERE report_ts + 300 <= 7200"
    )
    assert_rows_equal(
        job.reports(), run_duckdb_query(tmp_path / "in", finalized_reports_sql)
    )


def test_kafka_cli_commands_match_file_broker_results(
    spark, resumed_send, tmp_path, monkeypatch
):
    bootstrap_servers = kafka_double.install_fake_kafka(
        spark, monkeypatch, tmp_path / "broker", build_uniform_shard_set(2)
    )

    def run_command(name, *options):
        cli.main(
            [
                name,
                f"--kafka={bootstrap_servers}",
                "--shards=2",
                f"--output={tmp_path / name}",
                *options,
            ],
            spark,
        )

    send = partial(
        run_command, "send", f"--data={resumed_send.parent}", "--part-records=50"
    )
    ingest = partial(run_command, "ingest", f"--state={tmp_path / 'ingest state'}")
    run_and_crash_before_move("ledger/000000000001.json", send)
    ingest()
    send()
    ingest()
    run_command("catch-up", "--steps=2", f"--state={tmp_path / 'catch-up state'}")

    broker = Kafka(spark, bootstrap_servers, build_uniform_shard_set(2))
    ledger_df = publishing.Outbox(spark, tmp_path / "send").sent_ranges()
    sent_counts_df = (
        ledger_df.union(ledger_df.where("part = 1"))
        .groupBy("topic", "shard")
        .sum("n_records")
    )
    end_offsets = broker.end_offsets()
    assert (
        end_offsets == from_rows(sent_counts_df.collect())
        and sum(end_offsets.values()) == 4 * 48
    )
    deduplicated_df = topics.drop_resent_records(broker.read({}, end_offsets), {})[0]
    expected_df = topics.from_kafka(
        publishing.read_sent_records(spark, resumed_send), "key"
    )
    assert_rows_equal(
        topics.from_kafka(deduplicated_df, "key").drop("msg_id"),
        expected_df.drop("msg_id"),
    )
    by_outcome = (
        TopicIngest(spark, tmp_path / "ingest", tmp_path / "ingest state")
        .summary()
        .groupBy("outcome")
    )
    assert_rows_equal(by_outcome.sum("n_messages"), [("loaded", 90), ("mark", 54)])
    assert_rows_equal(
        Tables(spark, tmp_path / "catch-up").read("like_events").select("post_id"),
        [(n,) for n in range(21)],
    )
