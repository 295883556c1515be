"""Exact pair counts and top-k candidates for very large groups.

A *hub* is a forum with very many members, or a friend whom very many people list. A person's *profile* is the
set of hubs they are in, and a *circle* is a subset of hubs together with the people who are in all of them. People
with narrow profiles are matched on the circle of exactly the hubs they share, so their pairs are never enumerated.

A wide profile has too many subsets to expand. Instead, it is joined to other distinct profiles on their smallest shared
hub, so each pair appears at most once. The largest hubs, which account for most pairs, are never used as join keys:
they are encoded as a bitmask and handled by :mod:`threadpulse.operators.bit_sets`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import product
from math import comb

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    log2,
    row_number,
    size,
)

from threadpulse.operators.bit_sets import pairs_sharing_at_least, signature_join
from threadpulse.operators.graph import GROUP, PAIR, SkewThresholds, SocialGraph
from threadpulse.operators.relational import (
    lookup,
    with_row_number,
    repartition_for_fanout,
    top_k,
    union,
)
from threadpulse.storage.scratch import (
    create_literal_df,
    materialize,
    materialize_with_metrics,
)

# A profile's top matches are first estimated from the widest profiles in each of its SEED_HUBS smallest hubs:
# SEEDS times the number requested, capped at MAX_SEEDS. A poor estimate adds comparisons but never changes the result.
SEED_HUBS = 4
SEEDS = 3
MAX_SEEDS = 1000

# Profiles are packed for comparison: hub IDs below 128 go into a bitmask, and the others into the ``rest`` array.
_BITMASK_TEMPLATE = "aggregate(filter(hubs, h -> h < 128 AND {}), 0L, (bits, h) -> bits | shiftleft(1L, int(h DIV 2)))"
_PACKED_HUB_COLUMNS = (
    f"{_BITMASK_TEMPLATE.format('true')} AS bits",
    f"{_BITMASK_TEMPLATE.format('h % 2 = 1')} AS forum_bits",
    "filter(hubs, h -> h >= 128) AS rest",
    "filter(hubs, h -> h >= 128 AND h % 2 = 1) AS forum_rest",
)

# Overlap expressions for two packed profiles. The second profile's columns are prefixed with "their_".
_SHARED_OVERFLOW_HUBS = "IF(size(rest) = 0 OR size(their_rest) = 0, array(), array_intersect(rest, their_rest))"
_OVERLAP = f"bit_count(bits & their_bits) + size({_SHARED_OVERFLOW_HUBS})"
_SHARED_FORUMS = """bit_count(forum_bits & their_bits)
    + IF(size(forum_rest) = 0, 0, size(array_intersect(forum_rest, their_rest)))"""
_IS_SMALLEST_SHARED = f"""IF(
    hub < 128,
    shiftrightunsigned(bits & their_bits, int(hub DIV 2)) = 1 AND size({_SHARED_OVERFLOW_HUBS}) = 0,
    hub = array_max({_SHARED_OVERFLOW_HUBS}))"""


def _prefix_non_key_columns(df: DataFrame, *keys: str) -> DataFrame:
    return df.toDF(*(name if name in keys else f"their_{name}" for name in df.columns))


def _explode_hub_subsets(profiles: DataFrame) -> DataFrame:
    """Explode each narrow profile into one row per non-empty subset of its hubs, stored in ``circle``."""
    return (
        profiles.where("NOT wide")
        .withColumn(
            "choice", expr("explode(sequence(1, shiftleft(1, size(hubs)) - 1))")
        )
        .withColumn(
            "circle", expr("filter(hubs, (hub, index) -> bit_get(choice, index) = 1)")
        )
    )


def _explode_hubs(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and hub. ``reach`` is the maximum overlap if that hub is the smallest one shared."""
    return profiles.selectExpr("*", "posexplode(hubs) AS (reach, hub)").withColumn(
        "reach", col("reach") + 1
    )


def _histogram_cell(hubs_col: str, n_pairs_expr: str) -> list[str]:
    n_forums_expr = f"size(filter({hubs_col}, hub -> hub % 2 = 1))"
    return [
        f"{n_forums_expr} AS n_forums",
        f"size({hubs_col}) - {n_forums_expr} AS n_friends",
        f"{n_pairs_expr} AS n_pairs",
    ]


class Hubs:
    """The hubs among a graph's groups, and the profiles of their members."""

    def __init__(self, graph: SocialGraph, groups: DataFrame, limits: SkewThresholds):
        self.graph, self.limits = graph, limits
        # Assign hub IDs in descending order of size. Forums get odd IDs and friends even ones, so that a set of hubs
        # is a plain integer array.
        ranked = with_row_number(
            groups.selectExpr(*GROUP, "-count AS lack"),
            "rank",
            keys=[],
            order=["lack", *GROUP],
        )
        self.groups, hub_metrics = materialize_with_metrics(
            ranked.selectExpr(*GROUP, "(rank - 1) * 2 + int(is_forum) AS hub"),
            count=count("*"),
            forums=expr(
                "bit_or(IF(is_forum AND hub < 128, shiftleft(1L, int(hub DIV 2)), 0L))"
            ),
        )
        self.n_hubs = hub_metrics["count"]
        self._forum_bits = hub_metrics["forums"]
        self.profiles, profile_metrics = materialize_with_metrics(
            lookup(graph.ties(), self.groups, GROUP, "inner")
            .groupBy("person_id")
            .agg(
                expr("sort_array(collect_list(hub)) AS hubs"),
                expr("collect_list(IF(is_forum, hub, NULL)) AS forum_hubs"),
                (count("*") > limits.profile_hubs).alias("wide"),
            ),
            wide=count_if("wide"),
        )
        self.any_wide = bool(profile_metrics["wide"])

    def with_shared_hubs(self, pairs: DataFrame) -> DataFrame:
        """Add ``hub_forums`` and ``hub_friends``, the counts of forum and friend hubs that each pair shares."""

        def count_shared(hubs_col: str) -> str:
            return f"bigint(greatest(size(array_intersect({hubs_col}, their_{hubs_col})), 0))"

        candidate_profiles = _prefix_non_key_columns(self.profiles).withColumnRenamed(
            "their_person_id", "candidate_id"
        )
        return (
            lookup(
                lookup(pairs, self.profiles, "person_id"),
                candidate_profiles,
                "candidate_id",
            )
            .withColumn("hub_forums", expr(count_shared("forum_hubs")))
            .selectExpr(
                *pairs.columns,
                "hub_forums",
                f"{count_shared('hubs')} - hub_forums AS hub_friends",
            )
        )

    def heads(self, k: int, interests: DataFrame | None) -> DataFrame:
        """Return a superset of each known person's top candidates by hub overlap, breaking ties by lowest ID.

        A candidate who shares only hubs with a person ranks below everyone who ranks higher on hub overlap alone. It is
        therefore enough to take the top ``k``, plus one for the person and one for each of their friends. With
        ``interests``, candidates are selected separately for each forum of interest.
        """
        friend_counts = self.graph.friendships.groupBy("person_id").agg(
            count("*").alias("n_friends")
        )
        if interests is None:
            scope_keys, candidates, queries = (
                [],
                self.profiles,
                lookup(self.profiles, self.graph.people, "person_id", "semi"),
            )
        else:
            scope_keys = ["forum_id"]
            candidates = lookup(
                self.graph.memberships, self.profiles, "person_id", "inner"
            )
            queries = lookup(interests, self.profiles, "person_id", "inner")
        candidates = candidates.selectExpr(
            "person_id AS candidate_id", *scope_keys, "hubs", "wide"
        )
        limit_expr = f"{k + 1} + coalesce(n_friends, 0) AS needed"
        queries = lookup(queries, friend_counts, "person_id").selectExpr(
            "person_id", *scope_keys, "hubs", "wide", limit_expr
        )
        # A bucket holds everyone in a circle or, if ``exactly`` is set, only those whose profile equals that set of hubs.
        query_dfs, candidate_dfs = (
            [_explode_hub_subsets(df).withColumn("exactly", lit(False))]
            for df in (queries, candidates)
        )
        if self.any_wide:
            query_dfs.append(
                self._best_profiles(queries, candidates, scope_keys).withColumn(
                    "exactly", lit(True)
                )
            )
            candidate_dfs.append(
                candidates.selectExpr("*", "hubs AS circle", "true AS exactly")
            )
        return self._first_in_line(
            union(query_dfs), union(candidate_dfs), [*scope_keys, "circle", "exactly"]
        ).select(*PAIR)

    def _first_in_line(
        self, queries: DataFrame, candidates: DataFrame, bucket_keys: Sequence[str]
    ) -> DataFrame:
        """Join each row of ``queries`` to the ``needed`` lowest ``candidate_id`` values in its bucket."""
        candidates = candidates.select(*bucket_keys, "candidate_id")
        bucket_sizes = candidates.groupBy(*bucket_keys).agg(count("*").alias("length"))
        # Generate positions page by page, since a person with very many friends may need an entire bucket.
        page_size = self.limits.group_size
        pages = (
            lookup(
                queries.select("person_id", *bucket_keys, "needed"),
                bucket_sizes,
                bucket_keys,
                "inner",
            )
            .withColumn("needed", least("length", "needed"))
            .withColumn("page", expr(f"explode(sequence(1L, needed, {page_size}))"))
        )
        positions = repartition_for_fanout(
            pages, "person_id", "page", *bucket_keys
        ).selectExpr(
            "person_id",
            *bucket_keys,
            f"explode(sequence(page, least(needed, page + {page_size - 1}))) AS place",
        )
        return lookup(
            positions,
            with_row_number(
                candidates, "place", keys=bucket_keys, order=["candidate_id"]
            ),
            [*bucket_keys, "place"],
        )

    def _best_profiles(
        self, queries: DataFrame, candidates: DataFrame, scope_keys: Sequence[str]
    ) -> DataFrame:
        """Return each person's top matching profiles as ``circle``, with the number of candidates ``needed`` from each.

        Only covers pairs where either profile is wide. Candidates are grouped by profile, and ``head`` is their lowest
        ID. The top n candidates are in the top n profiles, and the profile of rank r holds at most ``n + 1 - r`` of them.
        """
        # Batch queries that have the same profile and whose ``needed`` counts are within a factor of two.
        queries = queries.withColumn("level", ceil(log2("needed")))
        query_keys = [*scope_keys, "hubs", "level"]
        query_profiles = queries.groupBy(*query_keys, "wide").agg(
            F.max("needed").alias("wanted")
        )
        candidate_profiles = candidates.groupBy(*scope_keys, "hubs", "wide").agg(
            F.min("candidate_id").alias("head")
        )
        candidate_profiles = materialize(
            candidate_profiles.selectExpr("*", *_PACKED_HUB_COLUMNS)
        )
        rank_window = Window.partitionBy(*query_keys).orderBy(
            desc("overlap"), "their_head"
        )
        top_profiles = (
            self._promising(
                query_profiles.selectExpr("*", *_PACKED_HUB_COLUMNS),
                candidate_profiles,
                scope_keys,
            )
            .withColumn("overlap", expr(_OVERLAP))
            .where("overlap >= floor + int(their_head > floor_head)")
            .select(
                *query_keys,
                "wanted",
                col("their_hubs").alias("circle"),
                row_number().over(rank_window).alias("r"),
            )
            .where("r <= wanted")
        )
        matches = lookup(queries, top_profiles, query_keys, "inner").where(
            "r <= needed"
        )
        return matches.selectExpr(
            "person_id", *scope_keys, "circle", "needed + 1 - r AS needed"
        )

    def _with_floors(
        self,
        query_profiles: DataFrame,
        candidate_profiles: DataFrame,
        scope_keys: Sequence[str],
    ) -> DataFrame:
        """Add a lower bound for pruning: the overlap (``floor``) and lowest ID (``floor_head``) of the seed profile
        at rank ``wanted``."""
        hub_keys = [*scope_keys, "hub"]
        seeds = top_k(
            _explode_hubs(candidate_profiles),
            hub_keys,
            [size("hubs").desc(), "head"],
            MAX_SEEDS,
        )
        probes = (
            _explode_hubs(repartition_for_fanout(query_profiles, *scope_keys, "hubs"))
            .where(f"reach > size(hubs) - {SEED_HUBS}")
            .withColumn(
                "rank_no",
                expr(
                    f"explode(sequence(1, int(least({SEEDS} * wanted, {MAX_SEEDS}))))"
                ),
            )
        )
        sort_key_expr = (
            f"nvl2(their_head, struct(-({_OVERLAP}) AS lack, their_head AS head), NULL)"
        )
        return materialize(
            lookup(
                probes,
                _prefix_non_key_columns(seeds, *hub_keys, "rank_no"),
                [*hub_keys, "rank_no"],
            )
            .groupBy(*query_profiles.columns)
            .agg(
                expr(
                    f"get(sort_array(collect_set({sort_key_expr})), int(wanted - 1)) AS last"
                )
            )
            .selectExpr(
                *query_profiles.columns,
                "coalesce(-last.lack, 0) AS floor",
                "coalesce(last.head, 0) AS floor_head",
            )
        )

    def _promising(
        self,
        query_profiles: DataFrame,
        candidate_profiles: DataFrame,
        scope_keys: Sequence[str],
    ) -> DataFrame:
        """Return the distinct (query, candidate) profile pairs whose overlap may reach the query's lower bound.

        Pairs that share only bitmask hubs are found by a signature join. The others are joined on an overflow hub with
        prefix filtering: to share n hubs, their smallest shared hub cannot be among either profile's n - 1 largest.
        """
        query_profiles, join_keys = self._with_floors(
            query_profiles, candidate_profiles, scope_keys
        ), [*scope_keys, "wide"]
        # Narrow query profiles are matched only against wide candidate profiles.
        candidates = candidate_profiles.withColumn(
            "wide", expr("explode(IF(wide, array(true, false), array(true)))")
        )
        bitmask_pairs = signature_join(
            query_profiles,
            _prefix_non_key_columns(candidates, *join_keys),
            join_keys,
            self.limits.lane_size,
        )
        if self.n_hubs <= 64:
            return bitmask_pairs
        query_hubs, candidate_hubs = (
            _explode_hubs(df).where("hub >= 128") for df in (query_profiles, candidates)
        )
        bound_condition = (
            "least(reach, their_reach) >= floor + int(their_head > floor_head)"
        )
        overflow_pairs = self._meetings(
            query_hubs.where("reach >= floor"),
            candidate_hubs,
            join_keys,
            bound_condition,
        )
        return union(
            [bitmask_pairs.where(f"size({_SHARED_OVERFLOW_HUBS}) = 0"), overflow_pairs]
        )

    def _meetings(
        self,
        left: DataFrame,
        right: DataFrame,
        join_keys: Sequence[str],
        condition: str = "true",
    ) -> DataFrame:
        """Join two results of :func:`_explode_hubs` on each pair's smallest shared hub, salting the key with ``lane``."""
        n_salts = self.limits.lanes
        join_keys = [*join_keys, "hub", "lane"]
        left = left.withColumn("lane", expr(f"explode(sequence(0, {n_salts - 1}))"))
        right = _prefix_non_key_columns(
            right.withColumn("lane", expr(f"pmod(hash(hubs), {n_salts})")), *join_keys
        )
        return left.join(
            repartition_for_fanout(right, *join_keys).hint("merge"), join_keys
        ).where(f"{condition} AND {_IS_SMALLEST_SHARED}")

    def histogram(self) -> DataFrame:
        """Return signed counts that sum, per hub overlap, to the number of ordered (known person, other person) pairs."""
        profile_counts, metrics = materialize_with_metrics(
            self.profiles.join(
                self.graph.people.withColumn("known", lit(True)), "person_id", "left"
            )
            .groupBy("hubs", "wide")
            .agg(count("*").alias("n_all"), count("known").alias("n_known"))
            .selectExpr("*", *_PACKED_HUB_COLUMNS),
            count=count("*"),
            wide=count_if("wide"),
        )
        # Use decimals, because sums of these products can overflow a bigint before they cancel out.
        at_least_counts = (
            _explode_hub_subsets(profile_counts)
            .groupBy("circle")
            .agg(
                expr(
                    "(sum(n_known)::decimal(12) * sum(n_all)::decimal(12))::decimal(38) AS n_pairs"
                )
            )
            .selectExpr(*_histogram_cell("circle", "n_pairs"))
        )
        corrections = [profile_counts.selectExpr(*_histogram_cell("hubs", "-n_known"))]
        if self.any_wide:
            # Limit the transform's cell count to roughly the number of profile comparisons it saves.
            n_core_hubs = min(
                self.n_hubs,
                self.limits.core_hubs,
                (metrics["count"] * metrics["wide"]).bit_length(),
            )
            weight_exprs = "n_known AS n_left", "n_all AS n_right", "wide AS wanted"
            bitmasks = profile_counts.selectExpr(
                f"bits & {(1 << n_core_hubs) - 1} AS bits", *weight_exprs
            )
            forum_flags = [
                bool(self._forum_bits >> bit & 1) for bit in range(n_core_hubs)
            ]
            at_least_counts = at_least_counts.union(
                pairs_sharing_at_least(bitmasks, forum_flags)
            )
            if n_core_hubs < self.n_hubs:
                corrections.append(self._beyond_core(profile_counts, n_core_hubs))
        return union([self._exactly(at_least_counts), *corrections])

    def _beyond_core(self, profile_counts: DataFrame, n_core_hubs: int) -> DataFrame:
        """Return corrections that move pairs with a wide profile and a shared non-core hub to the right histogram cell."""
        non_core_hubs = _explode_hubs(profile_counts).where(f"hub >= {2 * n_core_hubs}")
        core_bits_expr = f"their_bits & {(1 << n_core_hubs) - 1}"
        # The join yields wide-wide pairs in both orders but wide-narrow pairs in only one, so add the reverse for those.
        n_pairs_expr = (
            "(n_known * their_n_all + IF(their_wide, 0, their_n_known * n_all))"
        )
        core_cell_expr = f"bit_count(forum_bits & {core_bits_expr}), bit_count(bits & {core_bits_expr})"
        corrections = self._meetings(
            non_core_hubs.where("wide"), non_core_hubs, []
        ).selectExpr(
            f"stack(2, {_SHARED_FORUMS}, {_OVERLAP}, {n_pairs_expr}, {core_cell_expr}, -{n_pairs_expr}) AS (n_forums, overlap, n_pairs)"
        )
        cell_keys = "n_forums", expr("overlap - n_forums AS n_friends")
        return corrections.groupBy(*cell_keys).agg(
            expr("sum(n_pairs::decimal(24)) AS n_pairs")
        )

    @staticmethod
    def _exactly(at_least_counts: DataFrame) -> DataFrame:
        """Convert counts of pairs sharing at least a given hub subset to exact overlap counts, by inclusion-exclusion.
        Runs on the driver: there are at most a few hundred sums, and Python integers keep the arithmetic exact.
        """
        exact_counts = Counter()
        for i, j, n_pairs in (
            at_least_counts.groupBy("n_forums", "n_friends").sum("n_pairs").collect()
        ):
            for f, r in product(range(i + 1), range(j + 1)):
                exact_counts[f, r] += (
                    (-1) ** (i - f + j - r) * comb(i, f) * comb(j, r) * int(n_pairs)
                )
        cells = [(*cell, n_pairs) for cell, n_pairs in exact_counts.items()]
        return create_literal_df(
            at_least_counts.sparkSession,
            cells,
            "n_forums int, n_friends int, n_pairs decimal(34)",
        )
