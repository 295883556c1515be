"""Tests that approximate queries stay within their error bounds, even on inputs too large for sketches to be exact."""

from bisect import bisect_left, bisect_right

from tests.support import to_multiset, run_duckdb_query
from threadpulse.functions.time import Schedule
from threadpulse.operators import activity, follow, traffic
from threadpulse.plans.activity import engaged_users_approx
from threadpulse.plans.activity_sql import ENGAGED_USERS_SQL
from threadpulse.plans.graph import candidate_pool_approx
from threadpulse.plans.graph_sql import EXACT_CANDIDATE_POOL_SQL
from threadpulse.plans.traffic import arrival_delay_quantiles, hot_posts_approx
from threadpulse.plans.traffic_sql import DAILY_LIKES_SQL, SORTED_DAILY_DELAYS_SQL


def index_by_key(table):
    return {row[:-1]: row[-1] for row in to_multiset(table)}


def assert_counts_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    assert all(
        estimated[key] >= 1 and abs(estimated[key] - n) <= max(2, 0.05 * n)
        for key, n in exact.items()
    )


def test_engaged_users_approx_is_within_tolerance(spark, any_folder):
    exact = run_duckdb_query(any_folder, ENGAGED_USERS_SQL)
    assert_counts_close(
        index_by_key(engaged_users_approx(spark, any_folder)), index_by_key(exact)
    )


def test_engaged_users_approx_is_within_tolerance_at_high_cardinality(spark):
    interactions_df = spark.range(600_000).selectExpr(
        "id div 100 AS ts",
        "id % 3 AS post_id",
        "id % 150001 AS person_id",
        "'like' AS kind",
    )
    schedule = Schedule(300, 6000, 300)
    exact_df = activity.engaged_users(interactions_df, schedule)
    assert_counts_close(
        index_by_key(activity.engaged_users_approx(interactions_df, schedule)),
        index_by_key(exact_df),
    )


def test_candidate_pool_approx_is_within_tolerance(spark, any_folder):
    exact = run_duckdb_query(any_folder, EXACT_CANDIDATE_POOL_SQL)
    assert_counts_close(
        index_by_key(candidate_pool_approx(spark, any_folder)), index_by_key(exact)
    )


def test_candidate_pool_approx_is_within_tolerance_for_large_overlapping_forums(spark):
    members_df = spark.range(20_000).selectExpr(
        "id div 10000 AS forum_id", "id - id div 10000 * 4000 AS person_id"
    )
    exact = {
        (n, 2) if 6000 <= n < 10_000 else (n, 1): (
            16_000 if 6000 <= n < 10_000 else 10_000
        )
        for n in range(16_000)
    }
    assert_counts_close(index_by_key(follow.candidate_pool_approx(members_df)), exact)


def test_identical_candidate_pools_get_identical_estimates(spark):
    large_df = spark.range(1000).selectExpr("0L AS forum_id", "id AS person_id")
    small_df = spark.range(81).selectExpr(
        "IF(id < 40, 1L, 2L) AS forum_id", "id AS person_id"
    )
    estimates_df = (
        follow.candidate_pool_approx(large_df.union(small_df))
        .where("person_id < 81")
        .select("est_pool")
        .distinct()
    )
    ((estimate,),) = estimates_df.collect()
    assert abs(estimate - 1000) < 30


def test_delay_quantiles_are_within_rank_error_bound(spark, any_folder):
    delays_by_key = index_by_key(run_duckdb_query(any_folder, SORTED_DAILY_DELAYS_SQL))
    actual = to_multiset(arrival_delay_quantiles(spark, any_folder))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, p) for key in delays_by_key for p in (500, 900, 990, 999)
    )
    for event_type, day, per_mille, n_events, delay in actual:
        delays = delays_by_key[event_type, day]
        min_rank = bisect_left(delays, delay) + 1
        max_rank = bisect_right(delays, delay)
        target_rank = per_mille * n_events / 1000
        assert n_events == len(delays) and min_rank <= max_rank
        assert (
            max(min_rank - target_rank, target_rank - max_rank) <= 0.001 * n_events + 1
        )


def test_hot_posts_approx_is_within_error_bounds(spark, any_folder):
    estimated = {
        (day, post, total): n
        for day, post, n, total in to_multiset(hot_posts_approx(spark, any_folder))
    }
    exact = {
        (day, post, total): n
        for day, post, n, total in to_multiset(
            run_duckdb_query(any_folder, DAILY_LIKES_SQL)
        )
    }
    assert {key for key, n in exact.items() if n >= key[2] / 100} <= estimated.keys()
    assert all(
        exact[key] >= key[2] / 200 >= abs(n - exact[key])
        for key, n in estimated.items()
    )


def test_heavy_hitters_are_found_when_post_count_exceeds_sketch_capacity(spark):
    post_id_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 WHEN id % 4 = 2 THEN -3 ELSE id END AS post_id"
    actual_df = traffic.heavy_hitter_posts(
        spark.range(400_000).selectExpr(
            post_id_expr, "timestamp_seconds(id % 86400) AS created_at"
        )
    )
    estimates = {row.post_id: row.est_likes for row in actual_df.collect()}
    assert estimates.keys() == {-1, -3}
    assert abs(estimates[-1] - 4000) <= 2000
