"""Helpers for building small test tables and comparing query results."""

from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from threadpulse.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}


def epoch_to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(
        milliseconds=round(seconds * 1000)
    )


def append_rows(data_dir, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file. Timestamps are given in epoch seconds; missing columns are null."""
    dtypes = dict(column.split() for column in SCHEMAS[table_name].split(", "))
    records = [
        {
            key: epoch_to_datetime(v) if dtypes[key] == "timestamp" else v
            for key, v in row.items()
        }
        for row in rows
    ]
    table = pa.Table.from_pylist(
        records,
        pa.schema({column: ARROW_TYPES[dtype] for column, dtype in dtypes.items()}),
    )
    append_parquet_file(data_dir, table_name, table)


def append_parquet_file(data_dir, table_name: str, table: pa.Table) -> None:
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    )


def run_duckdb_query(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def to_multiset(table) -> Counter:
    """Return the rows of a DataFrame or Arrow table as a multiset of tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = (
        [tuple(v) if isinstance(v, list) else v for v in column.to_pylist()]
        for column in table.columns
    )
    return Counter(zip(*columns))


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match, ignoring order. ``expected`` is a DataFrame, Arrow table or list of tuples."""
    actual_rows = to_multiset(actual)
    expected_rows = (
        Counter(expected) if isinstance(expected, list) else to_multiset(expected)
    )
    if actual_rows != expected_rows:
        raise AssertionError(
            f"unexpected {list(actual_rows - expected_rows)[:5]}, missing {list(expected_rows - actual_rows)[:5]}"
        )


def count_scanned_rows(df) -> int:
    """Execute a query and return the number of rows output by its Parquet scans."""
    df.collect()

    def sum_scan_rows(node) -> int:
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node_name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


class Crash(Exception):
    """Raised to simulate a job being killed."""
