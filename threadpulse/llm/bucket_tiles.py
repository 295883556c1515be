"""Find links between components of a MinHash bucket that remain disconnected after the pivot comparisons.

Each bucket is split into *tiles* of bounded size, with the tiles of its largest component numbered last. Each tile pair
is a *work unit*, unless both tiles belong to that component. Within a unit, :mod:`threadpulse.llm.parity_bitmaps`
prunes nearly all pairs below the threshold with no false negatives; the remaining candidates are stored in a bitmask,
one bit per pair. Shingles are fetched only for candidate texts, once per unit, and each pair is a candidate in only one
unit, that of its first shared band.

Bitmap comparison is quadratic in the number of similar but unlinked texts in a bucket, such as form letters. It costs
a few machine words per pair and is distributed across as many units as needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least, posexplode

from threadpulse.llm.batches import Columns, map_groups
from threadpulse.llm.parity_bitmaps import ShingleSketches
from threadpulse.llm.probminhash import probability_jaccard, weighted_sets
from threadpulse.operators.relational import lookup, prefilter, estimate_task_count
from threadpulse.session import get_shuffle_partitions
from threadpulse.storage.scratch import materialize, materialize_with_metrics

# For tile sizing, short texts count as MIN_SHINGLES. Tiles below MIN_TILE_SHINGLES aren't worth a work unit's overhead.
MIN_SHINGLES = 512
MIN_TILE_SHINGLES = 32 * MIN_SHINGLES

_BUCKET_KEY = ["family", "band", "bucket"]
_TILE_PAIR_KEY = [*_BUCKET_KEY, "first_tile", "second_tile"]
_CANDIDATE_SCHEMA = (
    "family bigint, band int, bucket bigint, first_tile int, second_tile int, node bigint, component bigint, "
    "marks binary"
)


def _plan_bucket_tiles(
    members_df: DataFrame, max_shingles: int
) -> tuple[DataFrame, int]:
    """Return the multi-component buckets, each with its ``largest`` component and tile counts, and the number of tasks
    needed for their work units. Like Spark's file splits, tiles shrink if there would be too few for all tasks.
    """
    spark = members_df.sparkSession
    buckets_df, metrics = materialize_with_metrics(
        members_df.groupBy(*_BUCKET_KEY, "component")
        .agg(
            expr(f"sum(least(greatest(size, {MIN_SHINGLES}), {max_shingles})) AS room"),
            count("*").alias("n"),
        )
        .groupBy(*_BUCKET_KEY)
        .agg(
            F.sum("room").alias("room"),
            F.sum("n").alias("n"),
            expr("max(struct(room, n, component)) AS largest"),
        )
        .where("n > largest.n"),
        room=expr("coalesce(sum(room), 0)"),
        meetings=expr("coalesce(sum(2D * n * (room - largest.room)), 0)"),
    )
    tile_size = min(
        max_shingles,
        max(metrics["room"] // get_shuffle_partitions(spark), MIN_TILE_SHINGLES),
    )
    tile_plan_df = buckets_df.selectExpr(
        *_BUCKET_KEY,
        "largest.component AS largest",
        f"int(least(n - largest.n, ceil((room - largest.room) / {tile_size}))) AS other_tiles",
        f"int(least(largest.n, ceil(largest.room / {tile_size}))) AS largest_tiles",
    )
    return tile_plan_df, estimate_task_count(spark, metrics["meetings"] / tile_size)


def _explode_tile_pairs(texts_df: DataFrame, tile_shingles: int) -> DataFrame:
    """Return one row per text for each work unit it belongs to. Single-component buckets produce no work units."""
    members_df = texts_df.select(
        "*", posexplode("buckets").alias("band", "bucket")
    ).where("NOT is_pivot[band]")
    tile_plan_df, num_tasks = _plan_bucket_tiles(members_df, tile_shingles)
    tile_expr = "IF(component = largest, other_tiles + pmod(hash(node), largest_tiles), pmod(hash(node), other_tiles))"
    partner_count_expr = "other_tiles + IF(component = largest, 0, largest_tiles)"
    tile_pairs_df = (
        lookup(members_df, tile_plan_df, _BUCKET_KEY, "inner")
        .withColumn("tile", expr(tile_expr))
        .withColumn("partner", expr(f"explode(sequence(0, {partner_count_expr} - 1))"))
        .withColumns(
            {
                "first_tile": least("tile", "partner"),
                "second_tile": greatest("tile", "partner"),
            }
        )
        .select(
            *texts_df.columns, "band", "bucket", "tile", "first_tile", "second_tile"
        )
    )
    # Units vary from two texts to two full tiles. Range partitioning balances rows per task; hashing would cause skew.
    return tile_pairs_df.repartitionByRange(num_tasks, *_TILE_PAIR_KEY)


def _drop_empty_rows_and_columns(
    rows: np.ndarray, columns: np.ndarray, marked: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_mask = marked.any(axis=1)
    column_mask = marked.any(axis=0)
    return rows[row_mask], columns[column_mask], marked[row_mask][:, column_mask]


def _screen_candidates(threshold: float, unit: pa.Table) -> Iterator[Columns]:
    """Yield a work unit's candidate pairs for verification as a bit matrix, with empty rows and columns dropped.

    For row texts, ``marks`` holds the row's bitmask; for column texts, it is null. Both are sorted by ``node``.
    """
    unit = unit.sort_by("node")
    unit_key = unit.select(_TILE_PAIR_KEY).slice(0, 1).to_pylist()[0]
    tiles = unit["tile"].to_numpy()
    rows, columns = (
        np.flatnonzero(tiles == unit_key[side])
        for side in ("first_tile", "second_tile")
    )
    components = unit["component"].to_numpy()
    sketches = ShingleSketches.of(unit)
    marked = components[rows, None] != components[columns]
    if unit_key["first_tile"] == unit_key["second_tile"]:
        marked = np.triu(marked, 1)
    column_sketches = sketches.take(columns)
    for row, marks in zip(rows, marked):
        marks &= sketches.upper_bounds(row, column_sketches) >= threshold
    rows, columns, marked = _drop_empty_rows_and_columns(rows, columns, marked)
    if not len(rows):
        return
    by_band = (
        pc.list_flatten(unit[name]).to_numpy().reshape(len(unit), -1).T
        for name in ("buckets", "is_pivot")
    )
    for band, (buckets, is_pivot) in enumerate(zip(*by_band)):
        earlier_band_or_pivot = (
            (band < unit_key["band"]) | is_pivot[rows, None] | is_pivot[columns]
        )
        marked &= ~(earlier_band_or_pivot & (buckets[rows, None] == buckets[columns]))
    rows, columns, marked = _drop_empty_rows_and_columns(rows, columns, marked)
    for indices, marks in (
        (rows, list(map(bytes, np.packbits(marked, axis=1)))),
        (columns, [None] * len(columns)),
    ):
        yield {
            **{
                name: unit[name].to_numpy()[indices]
                for name in (*_TILE_PAIR_KEY, "node", "component")
            },
            "marks": marks,
        }


def _verify_candidates(threshold: float, unit: pa.Table) -> Iterator[Columns]:
    """Yield component links for a unit's candidate pairs that meet the threshold, skipping pairs already connected."""
    unit = unit.sort_by("node")
    rows = unit.filter(pc.is_valid(unit["marks"]))
    columns = unit.filter(pc.is_null(unit["marks"]))
    components = np.concatenate(
        [columns["component"].to_numpy(), rows["component"].to_numpy()]
    )
    column_sets = list(weighted_sets(columns["shingles"], columns["counts"]))
    links = {"left": [], "right": []}
    row_sets_with_marks = zip(
        weighted_sets(rows["shingles"], rows["counts"]), rows["marks"].to_pylist()
    )
    for row, (row_set, marks) in enumerate(row_sets_with_marks, len(columns)):
        pending = np.flatnonzero(np.unpackbits(np.frombuffer(marks, np.uint8)))
        while len(pending := pending[components[pending] != components[row]]):
            column, pending = pending[0], pending[1:]
            if probability_jaccard(*row_set, *column_sets[column]) >= threshold:
                links["left"].append(components[row])
                links["right"].append(components[column])
                components[components == components[row]] = components[column]
    yield links


def find_candidate_pairs(
    texts_df: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Return each work unit's same-family, cross-component pairs that share a band and may meet the threshold.

    ``texts_df`` has one row per ``node``, with its ``family``, ``component``, ``buckets``, ``bitmap``, ``size`` and
    ``total``. ``is_pivot`` flags the buckets where the node is the pivot and was already compared with all members.
    """
    work_units = _explode_tile_pairs(texts_df, tile_shingles).groupBy(*_TILE_PAIR_KEY)
    return materialize(
        map_groups(
            texts_df.sparkSession,
            work_units,
            partial(_screen_candidates, threshold),
            _CANDIDATE_SCHEMA,
        )
    )


def class_links(marked: DataFrame, profiles: DataFrame, threshold: float) -> DataFrame:
    """Return links (``left``, ``right``) connecting the same components as all candidates that meet the threshold."""
    spark = marked.sparkSession
    candidate_profiles_df = prefilter(
        profiles.select("node", "shingles", "counts"), marked, "node"
    )
    work_units_df = lookup(
        marked, candidate_profiles_df, "node", "inner"
    ).repartitionByRange(get_shuffle_partitions(spark), *_TILE_PAIR_KEY)
    return map_groups(
        spark,
        work_units_df.groupBy(*_TILE_PAIR_KEY),
        partial(_verify_candidates, threshold),
        "left bigint, right bigint",
    )
