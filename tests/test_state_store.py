import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import Crash, assert_rows_equal
from threadpulse.storage.location import Location
from threadpulse.streaming.state_store import KeyedState


@pytest.fixture
def store(spark, tmp_path):
    store = KeyedState(Location(spark, tmp_path), ["key"], [F.min("ts").alias("ts")])
    yield store
    store.close()


def make_hashed_key_rows(spark, ts, *range_args):
    return spark.range(*range_args).selectExpr(
        "xxhash64(id) AS key", f"bigint({ts}) AS ts"
    )


def test_merge_does_one_lookup_per_key_regardless_of_state_size(spark, store):
    def measure_merge_reads():
        assert (
            store.merge(make_hashed_key_rows(spark, 9, 0, 20_000, 10))
            .where("ts = 1")
            .count()
            == 2000
        )
        metrics = store.progress()["stateOperators"][0]["customMetrics"]
        return (
            metrics["rocksdbGetCount"],
            metrics["rocksdbTotalBytesReadThroughIterator"],
        )

    store.merge(make_hashed_key_rows(spark, 1, 20_000))
    small_state_reads = measure_merge_reads()
    store.merge(make_hashed_key_rows(spark, 2, 20_000, 200_000))
    assert measure_merge_reads() == small_state_reads == (2000, 0)


def test_state_survives_a_restart_and_an_interrupted_merge(spark, store, monkeypatch):
    def fail_write(location, df):
        df.count()
        raise Crash

    store.merge(make_hashed_key_rows(spark, 5, 2))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "write_table", fail_write)
        store.merge(make_hashed_key_rows(spark, 7, 1, 3))
    assert_rows_equal(
        store.merge(make_hashed_key_rows(spark, 7, 1, 3)).select("ts"), [(5,), (7,)]
    )
    assert_rows_equal(store.merge(make_hashed_key_rows(spark, 8, 0)), [])
    store.close()
    assert_rows_equal(
        store.merge(make_hashed_key_rows(spark, "NULL", 4)).select("ts"),
        [(5,), (5,), (7,), (None,)],
    )
