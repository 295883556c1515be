"""Group near-duplicate embeddings by cosine similarity, screening with binary codes and verifying in double precision.

1. Identical vectors are deduplicated into one *node*, which is encoded once (:mod:`threadpulse.llm.binary_codes`).
2. Random-hyperplane LSH assigns the codes to buckets, once per *band*. Larger inputs use more hyperplanes per band,
   and more bands to compensate, so the probability of missing a link is the same at every size.
3. Each bucket is split into *tiles* of bounded size. Each tile, and each pair of tiles, is a *unit* of work, in which
   similarity estimates and their bounds flag the candidate pairs that may reach the threshold, using one bit per pair.
4. Only the vectors of candidate pairs are fetched. Each unit verifies those pairs exactly and returns one row per
   vector: its link count and one vector that it is connected to. Pairs are never materialized as rows.

Large clusters of distinct but similar vectors cause hot buckets. Vectors that provably all link to each other form a
*core* (:mod:`threadpulse.llm.vector_cores`) and are compared only with nearby vectors outside it. A cluster that is
too loose to form a core takes quadratic time, spread evenly over as many units as it needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from threadpulse.llm.arrays import to_binary_array, matrix_to_list_array, to_byte_buffer
from threadpulse.llm.batches import Columns, map_batches, map_groups
from threadpulse.llm.binary_codes import (
    QuantizedVectors,
    compute_band_keys,
    normalize_rows,
)
from threadpulse.llm.components import connected_components
from threadpulse.llm.vector_cores import Cores, find_cores
from threadpulse.operators.relational import lookup, repartition_for_fanout, union
from threadpulse.storage.scratch import materialize, materialize_with_metrics

MAX_BAND_BITS = 30

# Buckets with more tiles than this are searched for a core.
HOT_BUCKET_TILES = 4

# Number of rows per batch when computing exact cosine similarities.
EXACT_ROWS = 256

_CODE_SCHEMA = "signs binary, factor float, levels binary, step float, blur float"
_BUCKET_KEY = ["scope", "band", "key"]
_TILE_PAIR_KEY = [*_BUCKET_KEY, "first_tile", "second_tile"]


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the candidate pair search. No setting can link a pair below the threshold.

    A pair exactly at the threshold shares no bucket with probability at most ``miss_rate``, and a closer pair far
    less often. Confidence intervals span ``deviations`` standard deviations and by default fail for fewer than one
    pair in ten million. A tile holds about ``tile_size`` vectors.
    """

    miss_rate: float = 1e-6
    deviations: float = 5.5
    tile_size: int = 2048
    seed: int = 0

    def banding(self, n_vectors: int, threshold: float) -> tuple[int, int]:
        """Return the band count and bits per band that meet the miss rate with the least replication of each code."""
        collision_prob = 1 - math.acos(threshold) / math.pi

        def count_bands(bits: int) -> int:
            miss_prob = 1 - collision_prob**bits
            return (
                math.ceil(math.log(self.miss_rate) / math.log(miss_prob))
                if miss_prob
                else 1
            )

        bits = min(
            range(MAX_BAND_BITS + 1),
            key=lambda b: count_bands(b) * math.ceil(n_vectors / (self.tile_size << b)),
        )
        return count_bands(bits), bits


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(
        np.ascontiguousarray(matrix).ravel(),
        np.arange(len(matrix) + 1) * matrix.shape[1],
    )


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    return to_byte_buffer(column.combine_chunks())[0].reshape(len(column), -1)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _encode(
    bands: int, bits: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            unit_vectors = normalize_rows(_to_matrix(rows["vector"]))
            codes = QuantizedVectors.of(unit_vectors, seed)._asdict()
            yield {
                "node": rows["node"],
                "scope": rows["scope"],
                "keys": matrix_to_list_array(
                    compute_band_keys(unit_vectors, bands, bits, seed)
                ),
                **{
                    name: _matrix_to_binary(column) if column.ndim == 2 else column
                    for name, column in codes.items()
                },
            }


def _screen_candidates(
    threshold: float, deviations: float, unit: pa.Table
) -> Iterator[Columns]:
    """Flag the pairs in a work unit that need exact verification, as a bit matrix with empty rows and columns dropped.

    Row nodes carry their row's bitmap in ``marks``, which is null for column nodes. Both are sorted by node.
    A pair that shares several buckets is flagged only in the first, and pairs within a core are skipped.
    """
    unit = unit.sort_by("node")
    unit_key = unit.select(_TILE_PAIR_KEY).slice(0, 1).to_pylist()[0]
    tiles = unit["tile"].to_numpy()
    rows, columns = (
        np.flatnonzero(tiles == unit_key[side])
        for side in ("first_tile", "second_tile")
    )
    if not len(rows) or not len(columns):
        return
    codes = QuantizedVectors(
        *(
            _unpacked(c) if pa.types.is_binary(c.type) else c.to_numpy()
            for c in unit.select(QuantizedVectors._fields)
        )
    )
    row_codes = codes.take(rows)
    column_codes = codes.take(columns)
    candidates = row_codes.may_reach(column_codes, threshold, deviations)
    if unit_key["first_tile"] == unit_key["second_tile"]:
        candidates = np.triu(candidates & candidates.T, 1)
    rows, columns, candidates = _drop_empty_rows_and_columns(rows, columns, candidates)
    for keys in (
        unit["core"].to_numpy(),
        *_to_matrix(unit["keys"]).T[: unit_key["band"]],
    ):
        candidates &= keys[rows, None] != keys[columns]
    rows, columns, candidates = _drop_empty_rows_and_columns(rows, columns, candidates)
    if len(rows):
        for indices, bitmaps in (
            (rows, _matrix_to_binary(np.packbits(candidates, axis=1))),
            (columns, pa.nulls(len(columns))),
        ):
            batch = (
                unit.select([*_TILE_PAIR_KEY, "node"])
                .take(indices)
                .combine_chunks()
                .to_batches()[0]
            )
            yield {**dict(zip(batch.schema.names, batch.columns)), "marks": bitmaps}


def _drop_empty_rows_and_columns(
    rows: np.ndarray, columns: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nonempty_rows = mask.any(axis=1)
    nonempty_columns = mask.any(axis=0)
    return (
        rows[nonempty_rows],
        columns[nonempty_columns],
        mask[nonempty_rows][:, nonempty_columns],
    )


def _bipartite_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite adjacency matrix with the first row in its connected component."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in range(len(adjacency)):
        frontier = [root] if row_roots[root] < 0 else []
        while len(frontier):
            row_roots[frontier] = root
            columns = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (column_roots < 0)
            )
            column_roots[columns] = root
            frontier = np.flatnonzero(
                adjacency[:, columns].any(axis=1) & (row_roots < 0)
            )
    return row_roots, column_roots


def _verify_candidates(threshold: float, unit: pa.Table) -> Iterator[Columns]:
    """Verify a work unit's candidate pairs, yielding each linked node's link count and a connected ``root``."""
    unit = unit.sort_by("node")
    rows = unit.filter(pc.is_valid(unit["marks"]))
    columns = unit.filter(pc.is_null(unit["marks"]))
    adjacency = np.unpackbits(
        _unpacked(rows["marks"]), axis=1, count=len(columns)
    ).view(bool)
    row_vectors = normalize_rows(_to_matrix(rows["vector"]))
    column_vectors = normalize_rows(_to_matrix(columns["vector"]))
    for start in range(0, len(row_vectors), EXACT_ROWS):
        batch = slice(start, start + EXACT_ROWS)
        candidate_columns = adjacency[batch].any(axis=0)
        adjacency[batch, candidate_columns] &= (
            row_vectors[batch] @ column_vectors[candidate_columns].T >= threshold
        )
    for side, other, links, roots in zip(
        (rows, columns),
        (columns, rows),
        (adjacency, adjacency.T),
        _bipartite_components(adjacency),
    ):
        n_links = np.einsum("ij,j->i", links, other["copies"].to_numpy())
        has_links = n_links > 0
        root = rows["node"].to_numpy()[roots[has_links]]
        yield {
            "node": side["node"].to_numpy()[has_links],
            "n_links": n_links[has_links],
            "root": root,
        }


def _explode_buckets(codes: DataFrame) -> DataFrame:
    return codes.select("*", posexplode("keys").alias("band", "key"))


def _plan_bucket_tiles(
    buckets: DataFrame, tile_size: int
) -> tuple[DataFrame, dict[str, int]]:
    """Allocate ``main_tiles`` for the ``n_main`` nodes of each bucket's ``main`` core, and ``tiles`` for the rest. The
    first ``near_tiles`` of the latter hold the ``n_near`` nodes close enough to possibly link to that core.

    Also returns two metrics: the maximum ``tiles`` per bucket and the total ``rows`` across all work units.
    """
    tiled = buckets.selectExpr(
        "*",
        f"int(ceil(n_main / {tile_size})) AS main_tiles",
        f"int(ceil(n_near / {tile_size})) AS near_tiles",
        f"near_tiles + int(ceil((count - n_main - n_near) / {tile_size})) AS tiles",
    )
    return materialize_with_metrics(
        tiled.where("tiles > 0"),
        tiles=expr("coalesce(max(tiles), 0)"),
        rows=expr(
            "coalesce(sum((count - n_main) * tiles + n_main * near_tiles + n_near * main_tiles), 0)"
        ),
    )


def _annotate_with_cores(
    nodes: DataFrame, codes: DataFrame, buckets: DataFrame, cores: Cores
) -> tuple[DataFrame, DataFrame]:
    """Add each code's own ``core`` and the cores it is ``near``, and prepare buckets for :func:`_plan_bucket_tiles`.

    A bucket's main core is the one with the most nodes in that bucket. A node outside all cores is its own core.
    """
    core_counts = (
        _explode_buckets(codes.join(cores.members, "node"))
        .groupBy(*_BUCKET_KEY, "core")
        .count()
    )
    largest_core = F.max(
        struct(col("count").alias("n_main"), col("core").alias("main"))
    ).alias("share")
    main_cores = materialize(
        core_counts.groupBy(*_BUCKET_KEY)
        .agg(largest_core)
        .select(*_BUCKET_KEY, "share.*")
    )
    codes = codes.join(cores.members.drop("n_links"), "node", "left").withColumn(
        "core", coalesce("core", "node")
    )
    non_members = lookup(
        _explode_buckets(codes), main_cores, _BUCKET_KEY, "inner"
    ).where("core <> main")
    non_members = materialize(
        non_members.selectExpr("node", "main AS core", *_BUCKET_KEY)
    )
    nearby_nodes = materialize(
        cores.within_reach(non_members.select("node", "core"), nodes)
    )
    n_near = (
        non_members.join(nearby_nodes, ["node", "core"])
        .groupBy(*_BUCKET_KEY)
        .agg(count("*").alias("n_near"))
    )
    buckets = (
        buckets.select(*_BUCKET_KEY, "count")
        .join(main_cores, _BUCKET_KEY, "left")
        .join(n_near, _BUCKET_KEY, "left")
    )
    nearby_cores = nearby_nodes.groupBy("node").agg(collect_list("core").alias("near"))
    return codes.join(nearby_cores, "node", "left"), buckets.fillna(
        0, ["n_main", "n_near"]
    )


def _explode_tile_pairs(codes: DataFrame, buckets: DataFrame, n_rows: int) -> DataFrame:
    """Replicate each code to all of its work units. Main core tiles are paired only with the tiles of nearby nodes."""
    tile_sql = """CASE
        WHEN core = main THEN tiles + pmod(xxhash64(node), main_tiles)
        WHEN array_contains(near, main) THEN pmod(xxhash64(node), near_tiles)
        ELSE near_tiles + pmod(xxhash64(node), tiles - near_tiles) END"""
    n_partners_sql = (
        "IF(tile >= tiles, near_tiles, tiles + IF(tile < near_tiles, main_tiles, 0))"
    )
    replicated = (
        lookup(
            _explode_buckets(codes),
            buckets.drop("count", "n_main", "n_near"),
            _BUCKET_KEY,
            "inner",
        )
        .withColumn("tile", expr(f"int({tile_sql})"))
        .withColumn(
            "partner",
            expr(
                f"explode(IF({n_partners_sql} > 0, sequence(0, {n_partners_sql} - 1), NULL))"
            ),
        )
        .withColumns(
            {
                "first_tile": least("tile", "partner"),
                "second_tile": greatest("tile", "partner"),
            }
        )
        .drop("main", "near", "tiles", "near_tiles", "main_tiles", "partner")
    )
    return repartition_for_fanout(replicated, *_TILE_PAIR_KEY, output_rows=n_rows)


def _compare(
    nodes: DataFrame, units: DataFrame, threshold: float, search: SearchConfig
) -> DataFrame:
    """Find the links in each work unit by screening the codes, then verifying candidates against the full vectors."""
    spark = nodes.sparkSession
    screen = partial(_screen_candidates, threshold, search.deviations)
    schema = "scope binary, band int, key int, first_tile int, second_tile int, node bigint, marks binary"
    candidates = materialize(
        map_groups(spark, units.groupBy(*_TILE_PAIR_KEY), screen, schema)
    )

    with_vectors = repartition_for_fanout(
        lookup(candidates, nodes.select("node", "vector", "copies"), "node", "inner"),
        *_TILE_PAIR_KEY,
    )
    schema = "node bigint, n_links bigint, root bigint"
    return materialize(
        map_groups(
            spark,
            with_vectors.groupBy(*_TILE_PAIR_KEY),
            partial(_verify_candidates, threshold),
            schema,
        )
    )


def _links(nodes: DataFrame, threshold: float, search: SearchConfig) -> DataFrame:
    """Return rows with a ``node``, a partial count of its links to other nodes' vectors, and a connected ``root``."""
    (max_scope_size,) = nodes.groupBy("scope").count().agg(F.max("count")).first()
    encode = partial(
        _encode, *search.banding(max_scope_size or 0, threshold), search.seed
    )
    schema = f"node bigint, scope binary, keys array<int>, {_CODE_SCHEMA}"
    codes = materialize(
        map_batches(nodes.select("node", "scope", "vector"), encode, schema)
    )

    bucket_counts = (
        _explode_buckets(codes).groupBy(*_BUCKET_KEY).count().where("count > 1")
    )
    initial_buckets = bucket_counts.selectExpr(
        "*", "bigint(NULL) AS main", "0L AS n_main", "0L AS n_near"
    )
    buckets, metrics = _plan_bucket_tiles(initial_buckets, search.tile_size)
    if metrics["tiles"] <= HOT_BUCKET_TILES:
        codes = codes.selectExpr("*", "node AS core", "NULL::array<bigint> AS near")
        return _compare(
            nodes,
            _explode_tile_pairs(codes, buckets, metrics["rows"]),
            threshold,
            search,
        )

    hot_members = lookup(
        _explode_buckets(codes),
        buckets.where(col("tiles") > HOT_BUCKET_TILES),
        _BUCKET_KEY,
        "inner",
    )
    cores = find_cores(
        nodes, hot_members.select("node", *_BUCKET_KEY), _BUCKET_KEY, threshold
    )
    codes, buckets = _annotate_with_cores(nodes, codes, buckets, cores)
    buckets, metrics = _plan_bucket_tiles(buckets, search.tile_size)
    verified_links = _compare(
        nodes, _explode_tile_pairs(codes, buckets, metrics["rows"]), threshold, search
    )
    return union([verified_links, cores.members.withColumnRenamed("core", "root")])


def _with_scope_and_digest(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Select ``vec_id``, ``vector``, its comparison ``scope``, and a ``digest`` of the last two (null if invalid)."""
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    rows = embeddings.select(
        col("vec_id").cast("bigint").alias("vec_id"),
        col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
        (col(within) if within else lit(0)).alias("part"),
    )
    is_valid = "part IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    return rows.selectExpr(
        "vec_id",
        "vector",
        "binary(concat(size(vector), ':', string(part))) AS scope",
        f"IF({is_valid}, struct(xxhash64(scope, vector) AS high, xxhash64(1, scope, vector) AS low), NULL) AS digest",
    )


def group_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Link the rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` to other rows, ``component_id`` (the lowest id in its
    connected component, including its own), and ``kept``, which is true if the row has that id.

    Vectors are compared only if they have the same dimension and the same value in the ``within`` column. A row has no
    links if that value is null, or if its vector is null, empty, zero, or contains a null or non-finite value.
    Duplicate rows link to each other, and rows that share an id are evaluated on their own vectors. ``component_id``
    is null only if all ids in the component are null. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rows = _with_scope_and_digest(embeddings, within)
    nodes = materialize(
        rows.where("digest IS NOT NULL")
        .groupBy("digest", "scope", "vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    links = _links(nodes, threshold, search)
    components = connected_components(
        links.selectExpr("node AS left", "root AS right").distinct()
    )
    intra_node_links = nodes.selectExpr(
        "node", "digest.*", "least_id", "copies - 1 AS n_links"
    )
    node_stats = materialize(
        union([intra_node_links, links.drop("root"), components])
        .groupBy("node")
        .agg(
            F.sum("n_links").alias("n_links"),
            *(F.max(c).alias(c) for c in ("high", "low", "least_id", "component")),
        )
        .selectExpr(
            "struct(high, low) AS digest",
            "n_links",
            "least_id",
            "coalesce(component, node) AS component",
        )
    )
    component_ids = node_stats.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    valid = lookup(
        rows.select("vec_id", "digest"),
        lookup(node_stats, component_ids, "component"),
        "digest",
        "inner",
    )
    invalid = rows.where("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return union([valid, invalid]).selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )
