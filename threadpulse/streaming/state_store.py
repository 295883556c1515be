"""Keyed state backed by Spark's state store, for keys that are too scattered to benefit from partitioning.

Only a streaming aggregation can use that store, but the keys that a job needs are known only inside its micro-batch,
once replies have been linked. The aggregation therefore runs as a second query alongside the job, which submits one
table at a time and gets back the updated rows. RocksDB keeps the state on the executors' disks and in the checkpoint,
so a step costs one lookup per key it touches, regardless of the total state size.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from threadpulse.session import get_shuffle_partitions
from threadpulse.storage.location import Location
from threadpulse.storage.scratch import new_scratch_folder

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the store's row count would cost a second lookup for every key.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Keys are nearly unique, so the small first-level aggregation hash map would only produce misses.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # The input files of an interrupted merge may be gone when Spark replays it. The job then resubmits the table.
    "spark.sql.files.ignoreMissingFiles": "true",
    "spark.sql.streaming.pollingDelay": "50ms",
}


class KeyedState:
    """Maintains running aggregates over all merged rows, grouped by ``keys``.

    A replayed step merges its rows again, so the ``aggregations`` must be idempotent, like ``min`` and ``max``.
    Merging a row of null values reads the state of its key without changing it.
    """

    def __init__(
        self, folder: Location, keys: Sequence[str], aggregations: Sequence[Column]
    ):
        self.folder = folder
        self.keys = keys
        self.measures = aggregations
        self._query: StreamingQuery | None = None
        self._answers: Location | None = None

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge ``df`` into the state and return the updated aggregates for its keys, and possibly a few others."""
        self._answers = new_scratch_folder(self.folder.spark)
        with (
            self.folder / "inbox"
        ).temporary_folder() as input_folder, ExitStack() as on_failure:
            on_failure.callback(self.close)
            with (input_folder / "rows").staged() as staging:
                # The store is sorted by key, so sequential reads and writes are faster than random access.
                df.sortWithinPartitions(self.keys[0]).write.parquet(staging.path)
            self._query = self._query or self._start(df.schema)
            self._query.processAllAvailable()
            on_failure.pop_all()
        return (
            self._answers / f"batch={self._answers.numbers('batch')[-1]}"
        ).read_table()

    def progress(self) -> dict | None:
        """Return Spark's progress report for the last merge, including state store metrics."""
        merge_reports = (
            [report for report in self._query.recentProgress if report["numInputRows"]]
            if self._query
            else []
        )
        return merge_reports[-1] if merge_reports else None

    def close(self) -> None:
        """Stop the query. The next merge restarts it from its checkpoint."""
        query, self._query = self._query, None
        if query:
            query.stop()

    def _start(self, schema: StructType) -> StreamingQuery:
        session = self.folder.spark.newSession()
        for name, value in {
            **STATE_STORE_CONF,
            "spark.sql.shuffle.partitions": get_shuffle_partitions(self.folder.spark),
        }.items():
            session.conf.set(name, value)
        stream_df = session.readStream.schema(schema).parquet(
            (self.folder / "inbox").path, recursiveFileLookup=True
        )
        writer = (
            stream_df.groupBy(*self.keys)
            .agg(*self.measures)
            .writeStream.outputMode("update")
        )
        writer = writer.foreachBatch(
            lambda df, batch_id: (self._answers / f"batch={batch_id}").write_table(df)
        )
        return writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        ).start()
