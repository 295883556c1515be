"""Tests for the jobs that read text files, run against real folders. All valid and malformed lines are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, current_timestamp, expr, sort_array

from tests.support import assert_rows_equal, to_multiset, run_duckdb_query
from threadpulse import cli
from threadpulse.jobs import loading, publishing, reports
from threadpulse.plans import files as file_plans
from threadpulse.plans.files_sql import PUBLISHED_PAYLOADS_SQL
from threadpulse.sources import files, topics
from threadpulse.sources.brokers import Kafka
from threadpulse.sources.records import EVENT_SCHEMAS, RECORD_SCHEMAS
from threadpulse.sources.replay import restore_data_folder
from threadpulse.sources.tables import Tables
from threadpulse.storage.tables import BatchLog, VersionedTables


def at(time_of_day, day=1):
    return f"1970-01-{day:02}T{time_of_day}:00Z"


def make_person_line(person_id, name):
    return f"{person_id}|{name}||male|1990-01-01|{at('00:00')}|10.0.0.1|Opera"


def write(folder, name, *lines):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(["header", *lines]) + "\n")


@pytest.fixture
def data(tmp_path):
    folder = tmp_path / "data"
    write(
        folder,
        "streams/post_event_stream.csv",
        f"1|5|{at('00:00')}||10.0.0.1|||two words|[1]|3|1",
        "",
    )
    write(
        folder,
        "streams/comment_event_stream.csv",
        f"7|6|{at('00:10')}|10.0.0.1|Opera|hi|1||1",
    )
    write(
        folder,
        "streams/likes_event_stream.csv",
        f"5|1|{at('00:12')}",
        f"x|1|{at('00:13')}",
        f"8|1|{at('00:20')}",
    )
    write(
        folder,
        "tables/person.csv",
        make_person_line(5, "Old"),
        make_person_line(6, "Bo"),
        make_person_line(5, "Ada"),
        "5|broken",
    )
    write(folder, "tables/forum.csv", f'3|"a|b"|{at("00:00")}')
    write(folder, "tables/forum_hasMember_person.csv", "3|5|", "3|6|", "3|8|", "4|5|")
    write(folder, "tables/person_knows_person.csv", "5|6", "5|6")
    return folder


def test_lines_are_numbered_across_splits_and_files(spark, data, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    texts = ["é" * (n % 7) for n in range(500)]
    write(data, "tables/places-1.csv", *texts)
    (data / "tables/places-2.csv.gz").write_bytes(gzip.compress(b"header\r\nlast"))
    expected = [
        (n, "tables/places-1.csv", n, text)
        for n, text in enumerate(["header", *texts], 1)
    ]
    expected += [
        (502, "tables/places-2.csv.gz", 1, "header"),
        (503, "tables/places-2.csv.gz", 2, "last"),
    ]
    assert_rows_equal(
        files.DataFolder(spark, data).lines(["places"]).drop("dataset"), expected
    )


def test_invalid_utf8_line_is_rejected(spark, data):
    (data / "tables/place.csv").write_bytes(b"header\n1|\xff||city\n2|ok||city\n")
    decoded_df = files.decode_dataset(
        files.DataFolder(spark, data).lines(["places"]), "places"
    )
    assert_rows_equal(
        decoded_df.select("line_no", "reason"), [(2, "encoding"), (3, None)]
    )


def test_restored_folder_preserves_archived_lines_and_order(
    spark, odd_folder, tmp_path
):
    archive_df = Tables(spark, odd_folder).read("file_lines")
    restored_df = files.DataFolder(
        spark, restore_data_folder(archive_df, RECORD_SCHEMAS, tmp_path)
    ).lines(RECORD_SCHEMAS)

    def collect_sorted_lines(df):
        return (
            files.filter_data_lines(df, *RECORD_SCHEMAS)
            .orderBy("dataset", "line_id")
            .select("dataset", "line")
            .collect()
        )

    assert collect_sorted_lines(restored_df) == collect_sorted_lines(archive_df)


@pytest.mark.parametrize("limit", [0, 1200, None])
def test_get_first_records_respects_limit(spark, odd_folder, limit):
    records_df = files.filter_data_lines(
        Tables(spark, odd_folder).read("file_lines"), "posts"
    )
    line_ids = sorted(row.line_id for row in records_df.collect())[:limit]
    assert_rows_equal(
        files.get_first_records(records_df, limit).select("record_no", "line_id"),
        list(enumerate(line_ids, 1)),
    )


def test_invalid_folders_and_unknown_tasks_fail_fast(spark, data, tmp_path):
    (tmp_path / "streams").mkdir()
    with pytest.raises(FileNotFoundError, match="tables"):
        reports.run_task(spark, tmp_path, "post-stats", tmp_path / "out")
    with pytest.raises(FileNotFoundError, match="places"):
        files.DataFolder(spark, data).lines(["places"])
    with pytest.raises(ValueError, match="unknown task"):
        reports.run_task(spark, data, "nonsense", tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_event_log_loads_each_file_once(spark, data, tmp_path):
    command = ["load-events", "--data", str(data), "--output", str(tmp_path / "log")]
    cli.main(command, spark)
    cli.main(command, spark)
    write(data, "streams/likes-more.csv", f"9|1|{at('00:00', day=2)}")
    cli.main(command, spark)
    summary_df = loading.summarize_event_log(spark, tmp_path / "log").where(
        "dataset = 'likes'"
    )
    assert_rows_equal(
        summary_df.select("event_day", "n_lines"),
        [("1970-01-01", 2), ("1970-01-02", 1), ("rejected", 1)],
    )
    assert (tmp_path / "log/likes/batch=1/event_day=1970-01-02").is_dir()
    assert_rows_equal(
        BatchLog(spark, tmp_path / "log/quarantine")
        .read()
        .select("file_name", "line_no", "line", "reason"),
        [
            ("streams/post_event_stream.csv", 3, "", "too_few_fields"),
            ("streams/likes_event_stream.csv", 3, f"x|1|{at('00:13')}", "person_id"),
        ],
    )


def test_graph_loads_upsert_by_id(spark, data, tmp_path):
    cli.main(
        ["load-graph", "--data", str(data), "--output", str(tmp_path / "graph")], spark
    )
    store = VersionedTables(spark, tmp_path / "graph")
    quarantine_df = store.read("quarantine").select("line", "reason")
    assert_rows_equal(
        quarantine_df, [("5|broken", "field_count"), ("4|5|", "unknown_left")]
    )
    write(data, "tables/person.csv", make_person_line(6, ""), make_person_line(9, "Cy"))
    write(data, "tables/person_knows_person.csv", "5|9")
    for _ in range(2):
        summary_df = loading.summarize_social_graph(
            loading.load_social_graph(spark, data, tmp_path / "graph")
        )
        assert_rows_equal(
            summary_df.drop("last_name"),
            [(5, "Ada", 2, 1), (6, None, 0, 1), (9, "Cy", 0, 0)],
        )


def test_rerun_overwrites_reports(spark, data, tmp_path):
    command = [
        "report",
        "post-stats",
        "--data",
        str(data),
        "--output",
        str(tmp_path / "out"),
    ]
    store = VersionedTables(spark, tmp_path / "out")
    cli.main([*command, "--records", "2"], spark)
    assert_rows_equal(store.read("engaged"), [(4500, 1, 2)])
    cli.main(command, spark)
    assert_rows_equal(store.read("engaged"), [(4500, 1, 3)])
    assert_rows_equal(store.read("counts"), [(2100, 1, 1, 0)])
    assert store.read("quarantine").count() == 2


def test_recommendations_for_selected_people(spark, data, tmp_path):
    store = reports.run_task(
        spark, data, "who-to-follow", tmp_path / "out", people=[5, 6, 404]
    )
    assert_rows_equal(
        store.read("recommendations"), [(3600, 5, (8,)), (3600, 6, (5, 8))]
    )


def test_publishing_is_idempotent(spark, data, tmp_path):
    for _ in range(2):
        published_counts = publishing.publish_topics(
            spark, data, tmp_path / "out", shards=2
        )
        assert published_counts == {"posts": 1, "comments": 1, "likes": 3}
    shard_df = (
        publishing.read_published_messages(spark, tmp_path / "out")
        .where("partition = 'likes-0'")
        .orderBy("msg_id")
    )
    payloads = [row.payload.decode() for row in shard_df.collect()]
    assert payloads == [
        "Watermark|0",
        "Watermark|300",
        "Watermark|600",
        f"5|1|{at('00:12')}",
        f"8|1|{at('00:20')}",
    ]
    with pytest.raises(FileExistsError):
        publishing.publish_topics(spark, data, tmp_path / "out", shards=2, limit=1)


def test_timestamped_lines_and_watermarks_are_published_across_four_shards(
    spark, odd_folder
):
    published_df = file_plans.publish_topics(spark, odd_folder)
    assert_rows_equal(
        published_df.drop("shard"), run_duckdb_query(odd_folder, PUBLISHED_PAYLOADS_SQL)
    )
    shards = sort_array(collect_set("shard"))
    distribution_df = published_df.groupBy("topic", expr("IF(is_mark, ts, NULL)")).agg(
        shards.alias("on")
    )
    assert_rows_equal(distribution_df.select("on").distinct(), [((0, 1, 2, 3),)])


def test_cli_pipeline_runs_end_to_end_from_files_to_reports(
    spark, data, tmp_path, capsys
):
    def run_cli(*args, **folders):
        cli.main(
            [
                *args,
                *(f"--{name}={tmp_path / folder}" for name, folder in folders.items()),
            ],
            spark,
        )

    run_cli("publish", data="data", output="topics")
    assert "likes: 3 lines" in capsys.readouterr().out
    run_cli("ingest", capture="topics/published", output="events", state="ingest-state")
    run_cli(
        "stream",
        "post-stats",
        "--finish",
        input="events",
        output="stats",
        state="stats-state",
    )
    assert_rows_equal(
        BatchLog(spark, tmp_path / "stats/engaged").read(), [(4500, 1, 3)]
    )
    run_cli("load-graph", data="data", output="graph")
    run_cli(
        "stream",
        "who-to-follow",
        "--finish",
        "--people=5",
        input="events",
        graph="graph",
        output="tips",
        state="s",
    )
    assert_rows_equal(
        BatchLog(spark, tmp_path / "tips/recommendations").read(), [(3600, 5, (8,))]
    )


def test_quarantined_rows_from_restored_folder_reference_original_file_and_line(
    spark, odd_folder, tmp_path
):
    archive_df = Tables(spark, odd_folder).read("file_lines")
    data = restore_data_folder(archive_df, RECORD_SCHEMAS, tmp_path / "data")
    loading.load_event_log(spark, data, tmp_path / "log")
    publishing.send_records(spark, data, tmp_path / "broker")
    quarantine_dfs = [
        BatchLog(spark, tmp_path / "log/quarantine").read(),
        loading.load_social_graph(spark, data, tmp_path / "graph").read("quarantine"),
        reports.run_task(spark, data, "unusual-activity", tmp_path / "reports").read(
            "quarantine"
        ),
        spark.read.parquet(str(tmp_path / "broker/sent/quarantine")),
    ]
    source_lines = to_multiset(archive_df.select("file_name", "line_no", "line"))
    for quarantine_df in quarantine_dfs:
        rejected_lines = to_multiset(
            quarantine_df.select("file_name", "line_no", "line")
        )
        assert (
            len({file_name for file_name, *_ in rejected_lines}) > 1
            and rejected_lines <= source_lines
        )


def test_backlog_loaded_in_multiple_batches_matches_single_batch(spark, data, tmp_path):
    for file_index in range(2):
        write(
            data,
            f"streams/likes-{file_index}.csv",
            f"9|1|{at('00:00', day=2 + file_index)}",
            "damaged",
        )
    loading.load_event_log(spark, data, tmp_path / "whole")
    loading.load_event_log(spark, data, tmp_path / "parts", max_bytes=1)
    assert BatchLog(spark, tmp_path / "parts/likes").numbers() == [0, 1, 2]
    for name in (*EVENT_SCHEMAS, "quarantine"):
        assert_rows_equal(
            *(
                BatchLog(spark, tmp_path / run / name).read()
                for run in ("parts", "whole")
            )
        )


def test_records_are_keyed_in_time_order_and_sent_once(spark, data, tmp_path):
    for _ in range(2):
        sent_counts = publishing.send_records(
            spark, data, tmp_path, shards=2, delay=120
        )
        assert sent_counts == {"posts": 1, "comments": 1, "likes": 3}
    likes_df = topics.from_kafka(
        publishing.read_sent_records(spark, tmp_path), "key"
    ).where("topic = 'likes'")
    actual_df = likes_df.selectExpr(
        "string(key)", "shard", "unix_seconds(arrived_at)", "left(string(payload), 1)"
    )
    watermarks = [
        (str(2 * tick + shard), shard, 300 * tick, "W")
        for tick in range(3)
        for shard in range(2)
    ]
    assert_rows_equal(
        actual_df,
        [*watermarks, ("6", 0, 840, "5"), ("7", 1, 900, "x"), ("8", 0, 1320, "8")],
    )
    with pytest.raises(ValueError, match="delay"):
        publishing.send_records(spark, data, tmp_path / "other", delay=300)


def test_kafka_records_match_simulated_broker_and_keep_original_timestamps(
    spark, data, tmp_path, monkeypatch
):
    received_dfs = []
    monkeypatch.setattr(Kafka, "append", lambda broker, df: received_dfs.append(df))
    for _ in range(2):
        cli.main(
            [
                "send",
                f"--data={data}",
                f"--output={tmp_path / 'real'}",
                "--kafka=broker.invalid:9092",
            ],
            spark,
        )
    publishing.send_records(spark, data, tmp_path / "stand-in")
    (kafka_df,), simulated_df = received_dfs, publishing.read_sent_records(
        spark, tmp_path / "stand-in"
    )
    assert sorted(kafka_df.collect()) == sorted(
        simulated_df.select(*kafka_df.columns).collect()
    )
    broker_timestamp_df = simulated_df.withColumn("timestamp", current_timestamp())
    no_headers_df = simulated_df.withColumn("headers", F.slice("headers", 1, 0))
    assert_rows_equal(
        topics.from_kafka(broker_timestamp_df), topics.from_kafka(no_headers_df)
    )


def test_broker_replay_preserves_records_order_and_timestamps(spark, odd_folder):
    records_df = file_plans.replay_to_broker(spark, odd_folder).withColumn(
        "is_mark", expr("payload LIKE 'Watermark|%'")
    )
    published_df = records_df.selectExpr(
        "topic", "payload", "is_mark", "record_ts - int(NOT is_mark)"
    )
    assert_rows_equal(
        published_df, run_duckdb_query(odd_folder, PUBLISHED_PAYLOADS_SQL)
    )
    assert_rows_equal(
        records_df.select("outcome").distinct(), [("loaded",), ("mark",), ("rejected",)]
    )
    likes = records_df.where("topic = 'likes'").orderBy("record_no").collect()
    sort_keys = [
        (row.record_ts, row.is_mark, row.shard if row.is_mark else 0) for row in likes
    ]
    assert sort_keys == sorted(sort_keys) and [row.record_no for row in likes] == list(
        range(len(likes))
    )


def test_release_command_emits_reports_on_simulated_broker_watermarks(
    spark, data, tmp_path
):
    write(data, "streams/posts-later.csv", f"2|5|{at('01:00')}||10.0.0.1|||text||3|1")
    write(
        data, "streams/comments-later.csv", f"8|6|{at('01:00')}|10.0.0.1|Opera|hi|2||1"
    )
    write(data, "streams/likes-later.csv", f"5|2|{at('01:00')}")
    cli.main(["send", f"--data={data}", f"--output={tmp_path / 'broker'}"], spark)
    folders = {"stand-in": "broker", "output": "stats", "state": "state"}
    cli.main(
        [
            "release",
            *(f"--{name}={tmp_path / folder}" for name, folder in folders.items()),
        ],
        spark,
    )
    assert_rows_equal(
        BatchLog(spark, tmp_path / "stats/counts").read(), [(2100, 1, 1, 0)]
    )
