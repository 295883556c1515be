"""Data folders: pipe-delimited text files with a header line, events in ``streams`` and other data in ``tables``.

Files are read into a *lines* DataFrame with one row per line: ``dataset``, ``file_name``, ``line_no`` (1 is the
header), ``line_id`` (increasing across a dataset's files) and ``line``. Lines end with LF or CRLF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    substring_index,
)

from threadpulse.operators.relational import (
    keep_last,
    lookup,
    with_row_number,
    prefilter,
    top_k,
    union,
)
from threadpulse.sources.records import RECORD_SCHEMAS, decode, invalid, filter_valid
from threadpulse.storage.location import Location, PathLike
from threadpulse.storage.scratch import materialize

# Glob pattern for each dataset. Matches files or folders prefixed with the dataset name, or the single file name
# that exports commonly use for it.
DATASET_FILES = {
    "posts": "streams/{posts*,post_event_stream.csv}",
    "comments": "streams/{comments*,comment_event_stream.csv}",
    "likes": "streams/likes*",
    "persons": "tables/{persons*,person.csv}",
    "forums": "tables/{forums*,forum.csv}",
    "members": "tables/{members*,forum_hasMember_person.csv}",
    "knows": "tables/{knows*,person_knows_person.csv}",
    "places": "tables/{places*,place.csv}",
}

SECTIONS = ("streams", "tables")
TEXT_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}

# Lineage table that maps each line in a folder restored from an archive to its original location.
ORIGINS_TABLE = "_origins"

# The primary key of each keyed dataset, and the parent dataset referenced by each edge dataset's left id.
PRIMARY_KEYS = {"persons": "person_id", "forums": "forum_id", "places": "place_id"}
EDGE_PARENT_DATASETS = {"members": "forums", "knows": "persons"}

# The largest per-group limit that Spark pushes down before the shuffle.
_MAX_PUSHDOWN_LIMIT = 1000


def get_section(dataset: str) -> str:
    return DATASET_FILES[dataset].partition("/")[0]


def _with_source_metadata(text_df: DataFrame, dataset: str) -> DataFrame:
    section = get_section(dataset)
    return text_df.select(
        lit(dataset).alias("dataset"),
        concat(
            lit(f"{section}/"),
            substring_index("_metadata.file_path", f"/{section}/", -1),
        ).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        expr(
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
        ),
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Add ``line_id`` and ``line_no`` to a text file scan without forcing any file into a single task.

    Lines are numbered within each file split, then offset by the line count of the preceding splits, using a table
    with one row per split. Columns derived from the lines are preserved.
    """
    content_columns = text_df.drop("dataset", "file_name", "split_start").columns
    text_df = materialize(text_df.withColumn("serial", monotonically_increasing_id()))
    split_keys = ["dataset", "file_name", "split_start"]

    def get_offset(*partition_keys: str) -> Column:
        preceding_splits = (
            Window.partitionBy(*partition_keys)
            .orderBy(*split_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            coalesce(F.sum("n_lines").over(preceding_splits), lit(0))
            + 1
            - col("first_serial")
        )

    split_offsets_df = (
        text_df.groupBy(*split_keys)
        .agg(F.min("serial").alias("first_serial"), count("*").alias("n_lines"))
        .select(
            *split_keys,
            get_offset("dataset").alias("id_shift"),
            get_offset("dataset", "file_name").alias("no_shift"),
        )
    )
    return text_df.join(materialize(split_offsets_df), split_keys).selectExpr(
        "serial + id_shift AS line_id",
        "dataset",
        "file_name",
        "serial + no_shift AS line_no",
        *content_columns,
    )


class DataFolder:
    """A data folder, validated on construction so that an invalid path fails fast."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.folder = Location(spark, path)
        for section in SECTIONS:
            if not (self.folder / section).is_folder():
                raise FileNotFoundError(
                    f"{self.folder} is not a data folder: it has no '{section}' directory"
                )

    def _entries(self, dataset: str) -> list[str]:
        pattern = DATASET_FILES[dataset]
        names = self.folder.names(pattern)
        if not names:
            raise FileNotFoundError(f"{self.folder} has no {dataset} file ({pattern})")
        return [(self.folder / get_section(dataset) / name).path for name in names]

    def lines(self, datasets: Iterable[str]) -> DataFrame:
        """Read all lines of the given datasets, numbering each dataset's lines in file name order."""
        reader = self.spark.read.options(**TEXT_OPTIONS)
        return number_lines(
            union(
                _with_source_metadata(reader.text(self._entries(name)), name)
                for name in datasets
            )
        )

    def new_files(self, datasets: Iterable[str], max_bytes: int) -> DataFrame:
        """Stream files as input for :func:`number_lines`, about ``max_bytes`` per dataset in each micro-batch."""
        reader = self.spark.readStream.options(
            **TEXT_OPTIONS, maxBytesPerTrigger=max_bytes
        )
        return union(
            _with_source_metadata(
                reader.text((self.folder / DATASET_FILES[name]).path), name
            )
            for name in datasets
        )

    def quarantine(self, decoded_dfs: Iterable[DataFrame]) -> DataFrame:
        """Like :func:`get_rejected_lines`, but report the original file and line number for a restored folder."""
        rejected_df = get_rejected_lines(decoded_dfs)
        if not (self.folder / ORIGINS_TABLE).exists():
            return rejected_df
        join_keys = ["dataset", "part", "place"]
        part_expr = r"regexp_extract(file_name, '/part=([0-9]+)/') AS part"
        keyed_df = rejected_df.selectExpr("*", part_expr, "line_no AS place")
        origins_df = prefilter(
            (self.folder / ORIGINS_TABLE).read_table(), keyed_df, *join_keys
        )
        origin_columns = {
            name: coalesce(f"origin.{name}", name)
            for name in ("line_id", "file_name", "line_no")
        }
        return (
            lookup(keyed_df, origins_df, join_keys)
            .withColumns(origin_columns)
            .select(*rejected_df.columns)
        )


def filter_data_lines(lines: DataFrame, *datasets: str) -> DataFrame:
    """Return the lines of the given datasets, excluding file headers."""
    return lines.where(col("dataset").isin(*datasets) & (col("line_no") != 1))


def get_first_records(records: DataFrame, limit: int | None = None) -> DataFrame:
    """Return each dataset's first ``limit`` data lines (all if None), with a 1-based ``record_no``."""
    if limit is not None and limit <= _MAX_PUSHDOWN_LIMIT:
        top_df = top_k(records, ["dataset"], ["line_id"], limit)
        return top_df.select(
            *records.columns, col("rank_no").cast("bigint").alias("record_no")
        )
    numbered_df = with_row_number(
        records, "record_no", keys=["dataset"], order=["line_id"]
    )
    return (
        numbered_df if limit is None else numbered_df.where(col("record_no") <= limit)
    )


def decode_dataset(lines: DataFrame, dataset: str) -> DataFrame:
    return decode(filter_data_lines(lines, dataset), dataset)


def get_latest_valid_records(decoded_df: DataFrame, dataset: str) -> DataFrame:
    """Deduplicate by primary key, keeping the last valid line. ``n_lines`` counts the valid lines per key."""
    return keep_last(
        filter_valid(decoded_df).select("line_id", *RECORD_SCHEMAS[dataset]),
        PRIMARY_KEYS[dataset],
        ["line_id"],
        "n_lines",
    )


def get_edge_id_columns(dataset: str) -> list[str]:
    """Return the names of an edge dataset's left and right id columns."""
    return list(RECORD_SCHEMAS[dataset])[:2]


def validate_left_ids(
    edges_df: DataFrame, dataset: str, parent_df: DataFrame
) -> DataFrame:
    """Set ``reason`` to ``unknown_left`` for otherwise valid edges whose left id is missing from ``parent_df``."""
    join_key = PRIMARY_KEYS[EDGE_PARENT_DATASETS[dataset]]
    parent_keys_df = (
        parent_df.select(join_key).distinct().withColumn("_known", lit(True))
    )
    reason = expr("coalesce(reason, nvl2(_known, NULL, 'unknown_left'))")
    return (
        lookup(edges_df, parent_keys_df, join_key)
        .withColumn("reason", reason)
        .drop("_known")
    )


def decode_edges(lines: DataFrame, dataset: str) -> DataFrame:
    """Decode an edge dataset and validate its left ids against the valid records of the parent dataset."""
    parent_df = filter_valid(decode_dataset(lines, EDGE_PARENT_DATASETS[dataset]))
    return validate_left_ids(decode_dataset(lines, dataset), dataset, parent_df)


def get_rejected_lines(
    decoded_dfs: Iterable[DataFrame], *extra_columns: str
) -> DataFrame:
    """Return a quarantine row for each invalid line, with its source location, raw text and rejection reason."""
    columns = [
        "line_id",
        "dataset",
        "file_name",
        "line_no",
        "line",
        "reason",
        *extra_columns,
    ]
    return union(invalid(df).select(*columns) for df in decoded_dfs)
