"""A file-backed test double for Spark's Kafka connector, with the same options, columns and offsets.

The ``kafka.bootstrap.servers`` option points to a directory that stores a list of records per topic partition. Like
the real sink, the double ignores any ``timestamp`` column and sets each record's timestamp at write time.
"""

import json
import pickle
import sys
from datetime import datetime, timezone
from itertools import groupby
from operator import attrgetter
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import datasource

from threadpulse.sources.brokers import RECORD_SCHEMA, Kafka


class _FakeKafkaLog(datasource.DataSourceReader, datasource.DataSourceWriter):
    def __init__(self, options):
        self.options = options
        self.folder = Path(options["kafka.bootstrap.servers"])

    def records(self, topic, shard) -> list[tuple]:
        return pickle.loads((self.folder / topic / str(shard)).read_bytes())

    def offsets(self, offset_spec: str) -> dict:
        if "assign" in self.options:
            shards = {
                topic: list(map(str, shard_ids))
                for topic, shard_ids in json.loads(self.options["assign"]).items()
            }
        else:
            topics = self.options["subscribe"].split(",")
            shards = {
                topic: sorted(file.name for file in (self.folder / topic).iterdir())
                for topic in topics
            }

        def resolve_offset(topic, shard):
            if offset_spec in ("earliest", "latest"):
                return len(self.records(topic, shard)) if offset_spec == "latest" else 0
            return json.loads(offset_spec)[topic][shard]

        return {
            topic: {shard: resolve_offset(topic, shard) for shard in shards[topic]}
            for topic in shards
        }

    def partitions(self, start=None, end=None):
        start = start or self.offsets(self.options.get("startingOffsets", "earliest"))
        end = end or self.offsets(self.options.get("endingOffsets", "latest"))
        return [
            datasource.InputPartition((topic, start[topic], end[topic]))
            for topic in end
        ]

    def read(self, partition):
        topic, start, end = partition.value
        for shard in end:
            yield from self.records(topic, shard)[start[shard] : end[shard]]

    def write(self, rows):
        shard_key = attrgetter("topic", "partition")
        for (topic, shard), shard_rows in groupby(
            sorted(rows, key=shard_key), shard_key
        ):
            log = self.records(topic, shard)
            for row in shard_rows:
                headers = [header.asDict() for header in row.headers]
                log.append(
                    (
                        topic,
                        shard,
                        len(log),
                        row.key,
                        row.value,
                        datetime.now(timezone.utc),
                        headers,
                    )
                )
            (self.folder / topic / str(shard)).write_bytes(pickle.dumps(log))
        return datasource.WriterCommitMessage()


class _FakeKafkaStreamReader(_FakeKafkaLog, datasource.DataSourceStreamReader):
    def initialOffset(self):
        return self.offsets(self.options.get("startingOffsets", "latest"))

    def latestOffset(self):
        return self.offsets("latest")


class _Connector(datasource.DataSource):
    @classmethod
    def name(cls):
        return "kafka_double"

    def schema(self):
        assert self.options["includeHeaders"] == "true"
        return RECORD_SCHEMA

    def reader(self, schema):
        return _FakeKafkaLog(self.options)

    def streamReader(self, schema):
        return _FakeKafkaStreamReader(self.options)

    def writer(self, schema, overwrite):
        return _FakeKafkaLog(self.options)


def install_fake_kafka(spark, monkeypatch, folder: Path, topic_shards) -> str:
    """Replace the Kafka connector with the test double, create empty shards, and return the fake broker address."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(_Connector)
    monkeypatch.setattr(Kafka, "connector", _Connector.name())
    for topic, shard in topic_shards:
        (folder / topic).mkdir(parents=True, exist_ok=True)
        (folder / topic / str(shard)).write_bytes(pickle.dumps([]))
    return str(folder)
