"""Compute pairwise overlap across the social graph: shared forums and mutual friends.

Both are modeled as group co-membership (see :meth:`SocialGraph.ties`), and a group of m people produces m * m pairs.
Small groups have bounded member lists, so each member gets a copy of the list and co-occurrences are counted directly.
Large groups are handled by :mod:`threadpulse.operators.hubs`, which operates on each person's set of large groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    struct,
)

from threadpulse.operators.graph import GROUP, PAIR, SkewThresholds, SocialGraph
from threadpulse.operators.hubs import Hubs
from threadpulse.operators.relational import lookup, repartition_for_fanout, union
from threadpulse.session import run_concurrently
from threadpulse.storage.scratch import materialize, materialize_with_metrics

HISTOGRAM_CELL = ("n_forums", "n_friends", "listed")


def _high_degree_people(ties: DataFrame, limits: SkewThresholds) -> DataFrame:
    counts = ties.groupBy("person_id").count()
    return materialize(
        counts.where(col("count") > limits.person_groups).selectExpr(
            "person_id", "true AS busy"
        )
    )


def _forum_features(
    memberships: DataFrame, interests: DataFrame, limits: SkewThresholds
) -> tuple[DataFrame, DataFrame | None]:
    """Return one row per forum membership (``joined``) or interest (``sought``), and the roamers (None if empty).

    A ``roamer`` is a person with too many such forums to replicate the lists to each of their groups.
    """
    joined = memberships.selectExpr("person_id", "forum_id AS joined")
    forums = union([joined, interests.selectExpr("person_id", "forum_id AS sought")])
    counts = (
        forums.groupBy("person_id").count().where(col("count") > limits.carried_forums)
    )
    roamers, metrics = materialize_with_metrics(
        counts.selectExpr("person_id", "true AS roamer"), count=count("*")
    )
    return lookup(forums, roamers, "person_id"), roamers if metrics["count"] else None


def _explode_candidate_pairs(candidates: DataFrame, n_pairs: float) -> DataFrame:
    """Explode each ``person_id``'s ``others`` arrays into ``candidate_id`` rows, partitioned for aggregation.

    Arrays are shuffled before exploding, keyed by person and a salt (``lane``), so identical pairs share a partition.
    High-degree (``busy``) people are salted by candidate; everyone else gets a constant salt.
    """
    unsalted_expr = "array(struct(0L AS lane, others))"
    salted_expr = (
        "transform(others, other -> struct(other AS lane, array(other) AS others))"
    )
    passthrough_cols = [
        name for name in candidates.columns if name not in ("others", "busy")
    ]
    salted = candidates.selectExpr(
        *passthrough_cols, f"inline(IF(busy, {salted_expr}, {unsalted_expr}))"
    )
    # Sorting before the explode is cheap and keeps each person's pairs contiguous in memory for counting and ranking.
    shuffled = repartition_for_fanout(
        salted, "person_id", "lane", output_rows=n_pairs
    ).sortWithinPartitions("person_id")
    return shuffled.select(
        *passthrough_cols, "lane", explode("others").alias("candidate_id")
    )


def shared_group_counts(
    edges: DataFrame,
    group_col: str,
    output_col: str,
    limits: SkewThresholds = SkewThresholds(),
) -> DataFrame:
    """Count the shared groups of each pair ``person_a < person_b`` that has any. ``edges`` must be distinct.

    The output is quadratic in group size, so prefer :class:`Overlaps` unless every pair is needed.
    Large groups are hashed into buckets (``tiles``), and each pair of buckets is processed independently.
    """
    sizes = (
        edges.groupBy(group_col)
        .count()
        .withColumn("tiles", ceil(col("count") / limits.group_size))
    )
    (n_pairs,), large_groups, high_degree = run_concurrently(
        edges.sparkSession,
        sizes.selectExpr("coalesce(sum(pow(count, 2)), 0)").first,
        lambda: materialize(sizes.where("tiles > 1").select(group_col, "tiles")),
        lambda: _high_degree_people(edges, limits),
    )
    buckets = (
        lookup(lookup(edges, large_groups, group_col), high_degree, "person_id")
        .fillna({"tiles": 1})
        .groupBy(group_col, "tiles", expr("pmod(xxhash64(person_id), tiles) AS tile"))
        .agg(expr("collect_list(struct(person_id, busy)) AS members"))
        .withColumn("partner", expr("explode(sequence(0L, tiles - 1))"))
    )
    partners = buckets.selectExpr(
        group_col, "partner AS tile", "tile AS partner", "members.person_id AS others"
    )
    join_keys = [group_col, "tile", "partner"]
    candidates = (
        repartition_for_fanout(buckets, *join_keys)
        .join(partners.hint("merge"), join_keys)
        .selectExpr("inline(members)", "others")
    )
    return (
        _explode_candidate_pairs(candidates, n_pairs)
        .where("person_id < candidate_id")
        .groupBy(*PAIR, "lane")
        .count()
        .selectExpr(
            "person_id AS person_a",
            "candidate_id AS person_b",
            f"count AS {output_col}",
        )
    )


class Overlaps:
    """Exact overlap queries over the known people in a graph."""

    def __init__(self, graph: SocialGraph, limits: SkewThresholds = SkewThresholds()):
        self.graph = graph.materialized()
        self.limits = limits
        ties = self.graph.ties()
        sizes = (
            ties.groupBy(*GROUP)
            .count()
            .withColumn("is_hub", col("count") > limits.group_size)
        )
        (n_hubs, self.n_small_pairs), self.busy = run_concurrently(
            ties.sparkSession,
            sizes.selectExpr(
                "count_if(is_hub)", "coalesce(sum(IF(is_hub, 0, pow(count, 2))), 0)"
            ).first,
            lambda: _high_degree_people(ties, limits),
        )
        self.hubs = Hubs(self.graph, sizes.where("is_hub"), limits) if n_hubs else None
        self.small_ties = (
            lookup(ties, self.hubs.groups, GROUP, "anti") if self.hubs else ties
        )

    def contenders(self, k: int, interests: DataFrame | None = None) -> DataFrame:
        """Return scored non-friend pairs, including each person's top ``k`` (highest overlap, then lowest id).

        If ``interests`` (person_id, forum_id) is given, a person's candidates must belong to one of those forums.
        Output columns: ``person_id``, ``candidate_id``, ``n_forums`` and ``n_friends``.
        """
        forums = roamers = None
        if interests is not None:
            interests = materialize(
                lookup(interests, self.graph.people, "person_id", "semi")
            )
            forums, roamers = _forum_features(
                self.graph.memberships, interests, self.limits
            )
        candidates = self._small_group_offers(forums)
        if self.hubs:
            candidates = union(
                [candidates, self._single_offers(self.hubs.heads(k, interests))]
            )
        pairs = (
            self._count(candidates)
            .where("NOT listed")
            .select(*PAIR, "n_forums", "n_friends")
        )
        return pairs if roamers is None else self._reachable(pairs, interests, roamers)

    def histogram(self) -> DataFrame:
        """Count ordered pairs by nonzero overlap and by whether the first person ``listed`` the second as a friend."""
        pairs = self._count(self._small_group_offers(None))
        partial_counts = pairs.withColumn("n_pairs", lit(1))
        if self.hubs:
            # The hub histogram bins pairs by hub overlap only, so move small-group pairs to their total-overlap bin.
            deltas = pairs.selectExpr(
                "stack(2, n_forums, n_friends, listed, 1L, hub_forums, hub_friends, false, -1L)"
                " AS (n_forums, n_friends, listed, n_pairs)"
            )
            corrections = deltas.groupBy(*HISTOGRAM_CELL).agg(
                F.sum("n_pairs").alias("n_pairs")
            )
            partial_counts = union(
                [corrections, self.hubs.histogram().withColumn("listed", lit(False))]
            )
        return (
            partial_counts.groupBy(*HISTOGRAM_CELL)
            .agg(F.sum("n_pairs").cast("bigint").alias("n_pairs"))
            .where("n_forums + n_friends > 0 AND n_pairs > 0")
        )

    def _small_group_offers(self, forums: DataFrame | None) -> DataFrame:
        """Build candidate lists from the small groups of each person who needs recommendations.

        If ``forums`` from :func:`_forum_features` is given, candidates are filtered to members of a forum of interest
        before any pair is shuffled. A 64-bit bitmask on each side skips most array comparisons.
        Roamers have only the bitmask, so their pairs still need an exact check.
        """
        agg_exprs = [
            "bit_or(wanted) AS wanted",
            "bit_or(offered) AS offered",
            "max(busy) AS busy",
        ]
        if forums is None:
            bitmasks = self.graph.people.selectExpr(
                "person_id", "-1L AS wanted", "-1L AS offered"
            )
            candidates_expr = "members.person_id"
        else:
            mask_sql = "nvl2({0}, shiftleft(1L, pmod(hash({0}), 64)), NULL) AS {1}"
            bitmasks = forums.selectExpr(
                "*",
                mask_sql.format("sought", "wanted"),
                mask_sql.format("joined", "offered"),
            )
            collect_sql = (
                "IF(max(roamer), NULL, collect_list(IF(roamer, NULL, {0}))) AS {0}"
            )
            agg_exprs += [collect_sql.format("sought"), collect_sql.format("joined")]
            predicate = "(member.offered & wanted) <> 0 AND arrays_overlap(member.joined, sought) IS NOT FALSE"
            candidates_expr = f"filter(members, member -> {predicate}).person_id"
        features = (
            union([bitmasks, self.busy]).groupBy("person_id").agg(*map(expr, agg_exprs))
        )
        # collect_list gains nothing from map-side aggregation, so repartition by group first (sizes are bounded).
        return (
            repartition_for_fanout(
                lookup(self.small_ties, features, "person_id"), *GROUP
            )
            .groupBy(*GROUP)
            .agg(collect_list(struct(*features.columns)).alias("members"))
            .where("size(members) > 1")
            .selectExpr(
                "*", "inline(filter(members, member -> member.wanted IS NOT NULL))"
            )
            .selectExpr("person_id", "busy", f"{candidates_expr} AS others", "is_forum")
        )

    def _single_offers(self, pairs: DataFrame) -> DataFrame:
        candidates = pairs.withColumn("others", array("candidate_id")).drop(
            "candidate_id"
        )
        return lookup(candidates, self.busy, "person_id")

    def _count(self, candidates: DataFrame) -> DataFrame:
        """Compute the total overlap of every candidate pair and friendship, flagging friendships as ``listed``."""
        friends = self.graph.friendships.selectExpr(
            "person_id", "friend_id AS candidate_id", "true AS listed"
        )
        pairs = (
            _explode_candidate_pairs(
                union([candidates, self._single_offers(friends)]), self.n_small_pairs
            )
            .where("person_id <> candidate_id")
            .groupBy(*PAIR, "lane")
            .agg(
                expr("count_if(is_forum) AS n_forums"),
                expr("count_if(NOT is_forum) AS n_friends"),
                expr("count(listed) > 0 AS listed"),
            )
        )
        if not self.hubs:
            return pairs
        totals = {
            "n_forums": expr("n_forums + hub_forums"),
            "n_friends": expr("n_friends + hub_friends"),
        }
        return self.hubs.with_shared_hubs(pairs).withColumns(totals)

    def _reachable(
        self, pairs: DataFrame, interests: DataFrame, roamers: DataFrame
    ) -> DataFrame:
        """Drop pairs involving a roamer if the candidate belongs to none of the person's forums of interest.

        The check joins through the candidate's forums or, for high-degree candidates, the person's interests.
        """
        candidate_roamers = roamers.selectExpr(
            "person_id AS candidate_id", "roamer AS their_roamer"
        )
        flagged = lookup(
            lookup(pairs, roamers, "person_id"), candidate_roamers, "candidate_id"
        )
        flagged = materialize(
            flagged.selectExpr(
                *pairs.columns, "coalesce(roamer, their_roamer, false) AS untested"
            )
        )
        untested = lookup(
            flagged.where("untested"),
            self.busy.toDF("candidate_id", "busy"),
            "candidate_id",
        )
        forums = self.graph.memberships.withColumnRenamed("person_id", "candidate_id")
        by_forums = lookup(
            untested.where("busy IS NULL"), forums, "candidate_id", "inner"
        )
        by_interests = lookup(untested.where("busy"), interests, "person_id", "inner")
        matches = [
            lookup(by_forums, interests, ["person_id", "forum_id"], "semi"),
            lookup(by_interests, forums, ["candidate_id", "forum_id"], "semi"),
        ]
        return union(
            [
                flagged.where("NOT untested").drop("untested"),
                union(matches).select(*pairs.columns).distinct(),
            ]
        )
