"""Relational operators that tolerate data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    unix_seconds,
)

from threadpulse.session import get_shuffle_partitions
from threadpulse.storage.scratch import materialize

# The bitmap in `split_by_keys` scales with the number of shuffle partitions, up to a fixed number of 64-bit words.
# Its size limit is independent of the number of keys.
BITMAP_WORDS_PER_PARTITION = 1 << 14
MAX_BITMAP_WORDS = 1 << 22

# Target output rows per task and maximum tasks per shuffle partition for `repartition_for_fanout`.
ROWS_PER_TASK = 500_000
MAX_TASKS_PER_PARTITION = 16


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_evaluated_once(
    rows: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add an expensive column via a single-row generator so downstream filters do not inline and re-evaluate it."""
    return rows.withColumn(output_col, explode(array(value)))


def _deduplicate_by_key(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    count_as: str | None,
) -> DataFrame:
    other_cols = [name for name in rows.columns if name != key and name not in order]
    deduped = rows.groupBy(key).agg(
        agg_func(struct(*order, *other_cols)).alias("_row"), count("*").alias("_rows")
    )
    columns = [name if name == key else f"_row.{name}" for name in rows.columns]
    return deduped.selectExpr(*columns, *([f"_rows AS {count_as}"] if count_as else []))


def keep_first(
    rows: DataFrame, key: str, order: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the lowest ``order``. Duplicates are combined map-side."""
    return _deduplicate_by_key(rows, key, order, F.min, count_as)


def keep_last(
    rows: DataFrame, key: str, order: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the highest ``order``, including its null values."""
    return _deduplicate_by_key(rows, key, order, F.max, count_as)


def get_earliest_versions(
    events: DataFrame, key: str, *columns: str, count_as: str | None = None
) -> DataFrame:
    """Return the earliest created version of each post or comment, breaking ties by lowest ``msg_id``.

    Output columns: the key, ``msg_id``, the requested columns and ``ts``.
    """
    order = ["created_at", "msg_id"]
    # Filter null keys explicitly: joins would infer this filter on only some branches, preventing exchange reuse.
    earliest = keep_first(
        events.where(f"{key} IS NOT NULL").select(key, *order, *columns),
        key,
        order,
        count_as,
    )
    return earliest.withColumn("ts", unix_seconds("created_at")).drop("created_at")


def lookup(
    facts: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``table`` with few rows per key. The join key types must match.

    Adaptive query execution (AQE) broadcasts the table if it is small and otherwise splits skewed partitions.
    It skips the split when an adjacent aggregate shares the join's partitioning, so a hash of the key is added
    as an extra join key to give the join its own exchanges.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys)
    joined = facts.withColumn("_route", key_hash).join(
        table.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def split_by_keys(
    rows: DataFrame, wanted: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches against ``wanted``.

    The keys are hashed into a bounded bitmap (a single-hash Bloom filter) that is broadcast and probed during the scan.
    """
    n_words = min(
        BITMAP_WORDS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
        MAX_BITMAP_WORDS,
    )
    bit_index = f"pmod(xxhash64({', '.join(keys)}), {n_words * 64}L)"
    word_index = f"shiftright({bit_index}, 6)"
    bitmask = f"shiftleft(1L, int({bit_index} & 63))"
    bitmap = broadcast(
        wanted.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bitmask}) AS _bits")
        )
    )
    is_set = expr(f"{word_index} = _word AND ({bitmask} & _bits) <> 0")
    return rows.join(bitmap, is_set, "semi"), rows.join(bitmap, is_set, "anti")


def prefilter(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """Return all rows whose key occurs in ``wanted``, plus all rows of any false-positive keys.

    Use this before an exact join that needs only a small fraction of a large table.
    """
    return split_by_keys(rows, wanted, *keys)[0]


def anti_join_keys(rows: DataFrame, excluded: DataFrame, *keys: str) -> DataFrame:
    """Perform an exact anti join, shuffling only the rows that may match."""
    possible_matches, unmatched = split_by_keys(rows, excluded, *keys)
    return union([unmatched, possible_matches.join(excluded, list(keys), "anti")])


def estimate_task_count(spark: SparkSession, output_rows: float) -> int:
    """Estimate the number of tasks for a stage that produces ``output_rows`` rows."""
    partitions = get_shuffle_partitions(spark)
    return min(
        max(int(output_rows / ROWS_PER_TASK), partitions),
        partitions * MAX_TASKS_PER_PARTITION,
    )


def repartition_for_fanout(
    rows: DataFrame, *keys: str, output_rows: float = 0
) -> DataFrame:
    """Repartition before a fan-out, where AQE would otherwise coalesce partitions based on the small input size."""
    return rows.repartition(estimate_task_count(rows.sparkSession, output_rows), *keys)


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank_no``. Spark applies the group limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank).where(col("rank_no") <= k)


def _range_partition(rows: DataFrame, output_col: str, *order: str) -> DataFrame:
    """Range-partition the rows and add the partition id. The result is materialized because boundaries are sampled."""
    return materialize(
        rows.repartitionByRange(*order).withColumn(output_col, spark_partition_id())
    )


def with_preceding_max(
    rows: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Column,
    block_bits: int | None = None,
) -> DataFrame:
    """Add the maximum ``value`` over the group's rows with a strictly smaller integer ``order``.

    Each group is split into blocks that are scanned in parallel, so the group-level window processes only one row
    per block. Blocks are roughly equal in size even if the order values are unevenly distributed. If those values are
    distinct, ``block_bits`` saves a pass by assigning every ``2 ** block_bits`` consecutive values to one block.
    """
    rows = rows.withColumns({"_value": value, "_order": order})
    if block_bits is None:
        rows = _range_partition(rows, "_block", *keys, "_order")
    else:
        rows = rows.withColumn("_block", shiftright("_order", block_bits))
    block_keys = [*keys, "_block"]
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy("_order")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    block_prefix_max = (
        rows.groupBy(*block_keys)
        .agg(F.max("_value").alias("_value"))
        .select(*block_keys, F.max("_value").over(preceding_blocks).alias("_carried"))
    )
    return (
        rows.withColumn(output_col, F.max("_value").over(preceding_rows))
        .join(block_prefix_max, block_keys, "left")
        .withColumn(output_col, greatest(output_col, "_carried"))
        .drop("_value", "_order", "_block", "_carried")
    )


def with_row_number(
    rows: DataFrame, output_col: str, *, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, without sorting a whole group in one task.

    Large groups are range-partitioned, and row numbers are offset by the group's row count in preceding partitions.
    """
    sliced = _range_partition(rows, "_slice", *keys, *order)
    slice_keys = [*keys, "_slice"]
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(*slice_keys)
        .count()
        .select(*slice_keys, F.sum("count").over(preceding_slices).alias("_offset"))
    )
    return (
        sliced.withColumn(
            output_col,
            row_number().over(Window.partitionBy(*slice_keys).orderBy(*order)),
        )
        .join(offsets.where("_offset IS NOT NULL"), slice_keys, "left")
        .withColumn(output_col, col(output_col) + coalesce("_offset", lit(0)))
        .select(*rows.columns, output_col)
    )
