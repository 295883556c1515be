"""The command line: ``python -m threadpulse COMMAND``, or this package's ``__main__.py`` under ``spark-submit``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from threadpulse import defaults
from threadpulse.jobs import loading, publishing, reports
from threadpulse.jobs.catch_up import CatchUpJob
from threadpulse.operators.outliers import Detector
from threadpulse.plans.follow import recommendations_everyone
from threadpulse.plans.graph import follow_score_fit
from threadpulse.session import build_session
from threadpulse.sources.brokers import Kafka
from threadpulse.sources.deliveries import Deliveries
from threadpulse.sources.feeds import Capture, KafkaFeed, FileBrokerFeed, TopicFeed
from threadpulse.sources.roster import ShardSet, Shard, build_uniform_shard_set
from threadpulse.sources.tables import EVENT_TABLES, Tables
from threadpulse.streaming.ingest import TopicIngest
from threadpulse.streaming.post_stats import PostStats
from threadpulse.streaming.released import WatermarkedPostStats
from threadpulse.streaming.settled import SettledStream
from threadpulse.streaming.unusual_activity import UnusualActivity
from threadpulse.streaming.who_to_follow import WhoToFollow

Command = Callable[[SparkSession, argparse.Namespace], None]


def shard_name(text: str) -> Shard:
    """A shard written as ``NAME:NUMBER``, or as ``NAME`` for a stream without shards."""
    name, _, number = text.partition(":")
    return name, int(number) if number else None


OPTIONS = {
    "task": {"choices": list(reports.TASK_DATASETS)},
    "--data": {
        "required": True,
        "help": "folder with the directories streams and tables",
    },
    "--input": {
        "required": True,
        "help": "folder of Parquet tables that grow by new files",
    },
    "--output": {"required": True, "help": "folder for the resulting tables"},
    "--state": {"required": True, "help": "folder from which the job resumes"},
    "--records": {
        "type": int,
        "help": "read only this many lines of each event dataset",
    },
    "--people": {
        "type": int,
        "nargs": "+",
        "default": defaults.TRACKED_PERSON_IDS,
        "help": "who gets suggestions",
    },
    "--graph": {
        "help": "output folder of load-graph; by default the graph tables of the input folder"
    },
    "--seed": {
        "type": int,
        "help": "draw missing cluster centers at random, from this seed",
    },
    "--shards": {
        "type": int,
        "help": f"shards per topic; by default the stored roster, or {defaults.TOPIC_SHARDS}",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running and look for input this often, such as '1 minute'",
    },
    "--max-files": {
        "type": int,
        "help": "new files per input, or commits of ingestion, per micro-batch",
    },
    "--max-bytes": {
        "type": int,
        "default": defaults.BATCH_BYTES,
        "help": "bytes of files per input and micro-batch",
    },
    "--max-messages": {
        "type": int,
        "default": defaults.BATCH_MESSAGES,
        "help": "broker messages per micro-batch",
    },
    "--await-shards": {
        "type": int,
        "default": 0,
        "help": "shards to wait for in input without commits",
    },
    "--retire": {
        "type": shard_name,
        "nargs": "+",
        "default": (),
        "help": "NAME:NUMBER of shards to stop waiting for",
    },
    "--number": {
        "type": int,
        "required": True,
        "help": "the delivery's number, from 0; a repeat changes nothing",
    },
    "--complete-before": {
        "type": int,
        "metavar": "SECOND",
        "help": "all earlier arrivals have now been delivered",
    },
    "--unordered": {
        "action": "store_true",
        "help": "deliveries overlap in time: only promises release reports",
    },
    "--part-records": {
        "type": int,
        "default": defaults.SEND_RECORDS,
        "help": "records per entry of the ledger",
    },
    "--steps": {
        "type": int,
        "default": 4,
        "help": "steps in which to work off the backlog",
    },
    "--live": {
        "action": "store_true",
        "help": "the input is still being written; implied by --every",
    },
    "--delay": {
        "type": int,
        "default": 1,
        "help": "seconds from an event's time to its record's time",
    },
    "--slack": {
        "type": int,
        "default": 0,
        "help": "seconds by which input files may be out of arrival order",
    },
    "--finish": {
        "action": "store_true",
        "help": "the input has ended for good: complete the open reports",
    },
    "--kafka": {
        "metavar": "BROKERS",
        "help": "Kafka bootstrap servers; needs Spark's Kafka connector",
    },
    "--capture": {"help": "folder whose table topic_messages stands in for the topics"},
    "--stand-in": {"help": "output folder of a send without --kafka"},
}


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute one of the three reports from a data folder."""
    detector = Detector(seed=args.seed)
    store = reports.run_task(
        spark,
        args.data,
        args.task,
        args.output,
        limit=args.records,
        people=args.people,
        detector=detector,
    )
    print(store.current())


def _build_streaming_job(
    spark: SparkSession, args: argparse.Namespace
) -> SettledStream:
    folders = (args.input, args.output, args.state)
    if args.task == "who-to-follow":
        graph = loading.read_social_graph(spark, args.graph) if args.graph else None
        return WhoToFollow(
            spark, *folders, reports.build_people_table(spark, args.people), graph
        )
    if args.task == "unusual-activity":
        return UnusualActivity(spark, *folders, Detector(seed=args.seed))
    return PostStats(spark, *folders)


def _print_idle_shards(job: SettledStream) -> None:
    for name, shard in job.silent_shards():
        print(f"waiting for {name}" + ("" if shard is None else f", shard {shard}"))


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute one of the three reports continuously from typed event tables."""
    job = _build_streaming_job(spark, args)
    job.delivery_slack, job.n_shards = args.slack, args.await_shards
    job.retire(args.retire)
    if args.every:
        job.start(args.every, args.max_files).awaitTermination()
    else:
        job.run(args.finish, args.max_files)
        if not args.finish:
            _print_idle_shards(job)


def _roster(args: argparse.Namespace) -> ShardSet | None:
    return build_uniform_shard_set(args.shards) if args.shards else None


def _build_topic_feed(spark: SparkSession, args: argparse.Namespace) -> TopicFeed:
    if args.kafka:
        return KafkaFeed(Kafka(spark, args.kafka, _roster(args)), args.max_messages)
    if args.stand_in:
        return FileBrokerFeed(publishing.stand_in(spark, args.stand_in), args.max_bytes)
    return Capture(spark, args.capture, _roster(args), max_bytes=args.max_bytes)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode raw topics into the typed event tables that `stream` reads."""
    job = TopicIngest(spark, args.output, args.state)
    if args.every:
        job.start(_build_topic_feed(spark, args), args.every).awaitTermination()
    else:
        job.run(_build_topic_feed(spark, args))


def release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the post statistics from raw topics, releasing each report when the marks of all shards allow it."""
    job = WatermarkedPostStats(
        spark,
        _build_topic_feed(spark, args),
        args.output,
        args.state,
        live=args.live or bool(args.every),
    )
    job.retire(args.retire)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.run()
        _print_idle_shards(job)


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Work off a broker's backlog into typed event tables, in steps that take all shards forward together."""
    broker = (
        Kafka(spark, args.kafka, _roster(args))
        if args.kafka
        else publishing.stand_in(spark, args.stand_in)
    )
    CatchUpJob(spark, broker, args.output, args.state).run(args.steps)


def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Commit the typed event tables of a folder as one delivery to the tables that `stream` reads."""
    source = Tables(spark, args.input)
    if not source.folder.exists():
        raise FileNotFoundError(f"there is no folder {source.folder}")
    tables = {
        event_type: source.location(name) for event_type, name in EVENT_TABLES.items()
    }
    events = {
        event_type: spark.read.parquet(table.path)
        for event_type, table in tables.items()
        if table.exists()
    }
    writer = Deliveries(spark, args.output, _roster(args), ordered=not args.unordered)
    is_new = writer.deliver(args.number, events, args.complete_before)
    print(
        f"delivery {args.number} " + ("committed" if is_new else "was committed before")
    )


def _print_line_counts(per_topic: Mapping[str, int]) -> None:
    for topic, n_lines in per_topic.items():
        print(f"{topic}: {n_lines} lines")


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the event files of a data folder as a capture of sharded topics with clock marks."""
    shards = args.shards or defaults.TOPIC_SHARDS
    _print_line_counts(
        publishing.publish_topics(spark, args.data, args.output, shards, args.records)
    )


def send(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send the event files of a data folder to a broker, or to a stand-in, as ordered, keyed and timed records."""
    options = (
        args.kafka,
        args.shards or defaults.TOPIC_SHARDS,
        args.records,
        args.delay,
        args.part_records,
    )
    _print_line_counts(publishing.send_records(spark, args.data, args.output, *options))


def recommend_everyone(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the stored follow suggestions of every known person."""
    recommendations_everyone(spark, args.input, args.output)


def fit_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn and store how much shared forums and common friends each say about friendship."""
    follow_score_fit(spark, args.input, args.output).show()


def load_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the new event files of a data folder to a typed log by day."""
    loading.load_event_log(spark, args.data, args.output, args.max_bytes)


def load_graph(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the graph files of a data folder into keyed tables."""
    print(loading.load_social_graph(spark, args.data, args.output).current())


def build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(
        prog="threadpulse",
        description="Analytics for a social network's event streams.",
    )
    commands = root.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command,
        *options: str,
        one_of: Sequence[str] = (),
        required: bool = False,
    ) -> None:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for option in options:
            sub.add_argument(option, **OPTIONS[option])
        if one_of:
            group = sub.add_mutually_exclusive_group(required=required)
            for option in one_of:
                group.add_argument(option, **OPTIONS[option])

    folders = ("--input", "--output", "--state", "--graph")
    add(report, "task", "--data", "--output", "--records", "--people", "--seed")
    pacing = ("--max-files", "--slack", "--await-shards", "--retire")
    add(
        stream,
        "task",
        *folders,
        "--people",
        "--seed",
        *pacing,
        one_of=("--every", "--finish"),
    )
    consuming = (
        "--output",
        "--state",
        "--every",
        "--max-bytes",
        "--max-messages",
        "--shards",
    )
    add(
        ingest, *consuming, one_of=("--kafka", "--capture", "--stand-in"), required=True
    )
    add(
        release,
        *consuming,
        "--live",
        "--retire",
        one_of=("--kafka", "--capture", "--stand-in"),
        required=True,
    )
    add(
        catch_up,
        "--output",
        "--state",
        "--steps",
        "--shards",
        one_of=("--kafka", "--stand-in"),
        required=True,
    )
    add(
        deliver,
        "--input",
        "--output",
        "--number",
        "--complete-before",
        "--shards",
        "--unordered",
    )
    add(publish, "--data", "--output", "--records", "--shards")
    add(
        send,
        "--data",
        "--output",
        "--kafka",
        "--records",
        "--shards",
        "--delay",
        "--part-records",
    )
    add(recommend_everyone, "--input", "--output")
    add(fit_score, "--input", "--output")
    add(load_events, "--data", "--output", "--max-bytes")
    add(load_graph, "--data", "--output")
    return root


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.command(spark or build_session(), args)
