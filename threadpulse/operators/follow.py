"""Follow recommendations. A candidate's score is the number of forums and friends shared with a person.

The graph is static and only a person's forums of interest change from hour to hour. Each person's top candidates
are therefore precomputed *per forum*, and each report merges a few of these shortlists: the top k across several
forums are always in the union of each forum's top k.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    try_divide,
)

from threadpulse.defaults import FOLLOW_WINDOW, NUM_SUGGESTIONS
from threadpulse.functions.time import Schedule
from threadpulse.operators import activity
from threadpulse.operators.graph import GROUP, PAIR, SkewThresholds, SocialGraph
from threadpulse.operators.overlap import Overlaps
from threadpulse.operators.relational import lookup, prefilter, top_k, union
from threadpulse.storage.scratch import materialize

# 2 ** 13 registers give a standard error of 1.2%.
POOL_SKETCH_BITS = 13

SCORE_PARTS = ("n_forums", "n_friends", "score")


def _top_candidates(pairs: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    scored = pairs.withColumn("score", col("n_forums") + col("n_friends"))
    ranked = top_k(scored, keys, [desc("score"), "candidate_id"], k)
    return ranked.select(*keys, "rank_no", "candidate_id", *SCORE_PARTS)


def _exclude_self_and_friends(
    pairs: DataFrame, graph: SocialGraph, people: DataFrame
) -> DataFrame:
    friends = lookup(graph.friendships, people, "person_id", "semi").withColumnRenamed(
        "friend_id", "candidate_id"
    )
    return pairs.where("person_id <> candidate_id").join(friends, list(PAIR), "anti")


def engagements(log: DataFrame, people: DataFrame) -> DataFrame:
    """Return the time at which each of the ``people`` first engaged with each post."""
    return activity.post_audience(lookup(log, people, "person_id", "semi")).drop(
        "last_ts"
    )


def active_engagements(
    deltas: DataFrame,
    first_engagements: DataFrame,
    schedule: Schedule,
    window: int = FOLLOW_WINDOW,
) -> DataFrame:
    """For each report, return prior engagements with posts that are active according to the per-tick ``deltas``."""
    active_posts = activity.snapshot_at_reports(
        activity.cumulative_states(deltas), schedule, window
    )
    return (
        lookup(first_engagements, active_posts, "post_id", "inner")
        .where("first_ts < report_ts")
        .select("report_ts", "person_id", "post_id", "first_ts")
    )


def active_engagements_from_log(
    log: DataFrame,
    first_engagements: DataFrame,
    schedule: Schedule,
    window: int = FOLLOW_WINDOW,
) -> DataFrame:
    """Compute :func:`active_engagements` from the interaction log, filtering out unrelated posts at scan time."""
    deltas = activity.steps(prefilter(log, first_engagements, "post_id"), schedule.grid)
    return active_engagements(deltas, first_engagements, schedule, window)


def interest_forums(interests: DataFrame, posts: DataFrame) -> DataFrame:
    """Count posts of interest per report, person and forum. ``forum_id`` is null for posts unknown at report time."""
    with_forum = lookup(interests, posts.select("post_id", "forum_id", "ts"), "post_id")
    return with_forum.groupBy(
        "report_ts", "person_id", expr("IF(ts < report_ts, forum_id, NULL) AS forum_id")
    ).agg(count("*").alias("n_posts"))


def candidate_scores(graph: SocialGraph, people: DataFrame) -> DataFrame:
    """Count the forums and friends each of the ``people`` shares with each non-friend, omitting pairs with none."""
    ties = graph.ties()
    person_ties = materialize(lookup(ties, people, "person_id", "semi"))
    overlap_counts = (
        lookup(
            ties.withColumnRenamed("person_id", "candidate_id"),
            person_ties,
            GROUP,
            "inner",
        )
        .groupBy(*PAIR)
        .agg(
            expr("count_if(is_forum) AS n_forums"),
            expr("count_if(NOT is_forum) AS n_friends"),
        )
    )
    return _exclude_self_and_friends(overlap_counts, graph, people)


def shortlists(
    graph: SocialGraph,
    people: DataFrame,
    k: int = NUM_SUGGESTIONS,
    bans: DataFrame | None = None,
) -> DataFrame:
    """Return each person's top ``k`` candidates among the members of each forum.

    ``bans`` (candidate_id, banned_from) excludes candidates from a given report time onward. Candidates are ranked
    separately for each ban time, so the shortlist always includes replacements for banned candidates.
    """
    scores = candidate_scores(graph, people)
    if bans is None:
        scores = scores.withColumn("banned_from", lit(None).cast("bigint"))
    else:
        scores = lookup(scores, bans, "candidate_id")
    members = graph.memberships.withColumnRenamed("person_id", "candidate_id")
    return _top_candidates(
        lookup(members, scores, "candidate_id", "inner"),
        ["person_id", "forum_id", "banned_from"],
        k,
    )


def recommendations(
    forums: DataFrame, forum_shortlists: DataFrame, k: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Return the top ``k`` candidates per report and person from the shortlists of their forums of interest."""
    candidates = (
        forums.join(forum_shortlists, ["person_id", "forum_id"])
        .where("banned_from IS NULL OR report_ts < banned_from")
        .select("report_ts", *PAIR, "n_forums", "n_friends")
        .distinct()
    )
    return _top_candidates(candidates, ["report_ts", "person_id"], k)


def recommendation_lists(
    forums: DataFrame, forum_shortlists: DataFrame, k: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Return a ranked, possibly empty ``recommended`` array for each report and person with an active post."""
    ranked = recommendations(forums, forum_shortlists, k).withColumn(
        "pick", struct("rank_no", "candidate_id")
    )
    return (
        union([ranked, forums.select("report_ts", "person_id")])
        .groupBy("report_ts", "person_id")
        .agg(expr("sort_array(collect_list(pick)).candidate_id AS recommended"))
    )


def recommendation_changes(ranked: DataFrame, schedule: Schedule) -> DataFrame:
    """Return the candidates ``added`` to or ``removed`` from each person's set since the previous report."""
    deltas = ranked.selectExpr(
        *PAIR,
        f"stack(2, report_ts, 1, report_ts + {schedule.period}, -1) AS (report_ts, vote)",
    )
    return (
        deltas.where(col("report_ts") <= schedule.last)
        .groupBy("report_ts", *PAIR)
        .agg(F.sum("vote").alias("vote"))
        .where("vote <> 0")
        .selectExpr(
            "report_ts", *PAIR, "IF(vote > 0, 'added', 'removed') AS change_type"
        )
    )


def follow_candidates(
    forums: DataFrame, graph: SocialGraph, people: DataFrame, schedule: Schedule
) -> DataFrame:
    """Return each person's all-time candidates, with the first report, last report and report count for each.

    Reports are packed into 64-bit bitmaps before forums are joined to members, then merged with bitwise OR.
    """
    first, period = schedule.first, schedule.period
    report_bitmaps = (
        forums.withColumn("number", expr(f"(report_ts - {first}) div {period}"))
        .groupBy("person_id", "forum_id", expr("number div 64 AS word"))
        .agg(
            expr("bit_or(shiftleft(1L, int(number % 64))) AS reports"),
            F.min("report_ts").alias("first_report_ts"),
            F.max("report_ts").alias("last_report_ts"),
        )
    )
    time_range_aggs = [
        F.min("first_report_ts").alias("first_report_ts"),
        F.max("last_report_ts").alias("last_report_ts"),
    ]
    candidates = (
        lookup(
            graph.memberships.withColumnRenamed("person_id", "candidate_id"),
            report_bitmaps,
            "forum_id",
            "inner",
        )
        .groupBy(*PAIR, "word")
        .agg(*time_range_aggs, bit_or("reports").alias("reports"))
        .groupBy(*PAIR)
        .agg(*time_range_aggs, F.sum(bit_count("reports")).alias("n_reports"))
    )
    return _exclude_self_and_friends(candidates, graph, people)


def recommend_everyone(
    graph: SocialGraph,
    interests: DataFrame | None = None,
    k: int = NUM_SUGGESTIONS,
    limits: SkewThresholds = SkewThresholds(),
) -> DataFrame:
    """Return the top ``k`` candidates for every known person, restricted to their forums in ``interests`` if given."""
    return _top_candidates(
        Overlaps(graph, limits).contenders(k, interests), ["person_id"], k
    )


def holdout_recall(
    graph: SocialGraph, k: int = NUM_SUGGESTIONS, num_folds: int = 10
) -> DataFrame:
    """Hold out one in ``num_folds`` friendships, in both directions, and compute hits and recall at each rank."""
    fold = expr(
        f"(pmod(person_id, {num_folds}) + pmod(friend_id, {num_folds})) % {num_folds}"
    )
    is_holdout = (fold == 0) & (col("person_id") != col("friend_id"))
    predictions = recommend_everyone(
        replace(graph, friendships=graph.friendships.where(~is_holdout)), k=k
    )
    holdout = graph.friendships.where(is_holdout).selectExpr(
        "person_id", "friend_id AS candidate_id", "true AS hidden"
    )
    ranks = graph.people.sparkSession.range(1, k + 1, numPartitions=1).selectExpr(
        "int(id) AS rank_no"
    )
    # Holdout pairs that were not recommended form one null-rank group, so the unpartitioned windows see k + 1 rows.
    per_rank = (
        union([predictions.join(holdout, list(PAIR), "full"), ranks])
        .groupBy("rank_no")
        .agg(count("score").alias("n_recommended"), count("hidden").alias("n_hits"))
        .withColumn("n_hidden", F.sum("n_hits").over(Window.partitionBy()))
        .where("rank_no IS NOT NULL")
    )
    return per_rank.withColumn(
        "recall",
        try_divide(F.sum("n_hits").over(Window.orderBy("rank_no")), "n_hidden"),
    )


def candidate_pool_approx(memberships: DataFrame) -> DataFrame:
    """Estimate the distinct member count across each person's forums, without enumerating pairs.

    Each forum has a HyperLogLog sketch. People with the same set of forums, identified by a 128-bit fingerprint,
    share a candidate pool, so the sketches are merged for only one representative per set.
    """
    sketches = memberships.groupBy("forum_id").agg(
        hll_sketch_agg("person_id", POOL_SKETCH_BITS).alias("sketch")
    )
    fingerprint = "struct(bit_xor(xxhash64(forum_id)) AS high, bit_xor(xxhash64(1, forum_id)) AS low) AS forum_set"
    people = materialize(
        memberships.groupBy("person_id").agg(
            count("*").alias("n_forums"), expr(fingerprint)
        )
    )
    representatives = people.groupBy("forum_set").agg(
        F.min("person_id").alias("person_id")
    )
    pool_sizes = (
        lookup(
            lookup(memberships, representatives, "person_id", "inner"),
            sketches,
            "forum_id",
        )
        .groupBy("forum_set")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("est_pool"))
    )
    return lookup(people, pool_sizes, "forum_set").select(
        "person_id", "n_forums", "est_pool"
    )
