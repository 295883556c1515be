"""Test activity, thread and recommendation rollups on inputs small enough to verify by hand."""

from datetime import date

import pytest

from tests.support import append_rows, assert_rows_equal
from tests.test_threads import resolve
from threadpulse.functions.time import DAY, TimeGrid, Schedule
from threadpulse.operators import activity, follow, rollups, threads
from threadpulse.operators.graph import SocialGraph
from threadpulse.sources.tables import SCHEMAS, Tables
from threadpulse.storage.scratch import create_literal_df

COLUMN_TYPES = {
    "kind": "string",
    "title": "string",
    "place_name": "string",
    "place_type": "string",
    "tags": "array<bigint>",
}


@pytest.fixture
def table(spark):
    def create_df(columns: str, *rows):
        return create_literal_df(
            spark,
            rows,
            ", ".join(
                f"{name} {COLUMN_TYPES.get(name, 'bigint')}" for name in columns.split()
            ),
        )

    return create_df


def test_active_interval_ends_only_on_an_inactive_tick(table):
    events = table("post_id ts", (1, 0), (1, 9), (2, 0), (2, 10), (3, 1), (3, 14))
    expected_intervals = [
        (1, 1, 5, 15, 2),
        (2, 1, 5, 5, 1),
        (2, 2, 15, 15, 1),
        (3, 1, 5, 20, 2),
    ]
    assert_rows_equal(
        activity.active_intervals(events, TimeGrid(0, 5), window=10), expected_intervals
    )
    expected_gauge = [
        (5, 3, 3, 0),
        (10, 2, 0, 1),
        (15, 3, 1, 0),
        (20, 1, 0, 2),
        (25, 0, 0, 1),
        (30, 0, 0, 0),
    ]
    assert_rows_equal(
        activity.active_post_gauge(events, Schedule(5, 30, 5), window=10),
        expected_gauge,
    )


def test_top_active_posts_excludes_both_window_bounds(table):
    events = table(
        "post_id ts",
        (3, 0),
        (3, 0),
        (3, 10),
        (3, 10),
        (3, 9),
        (2, 1),
        (2, 9),
        (1, 5),
        (4, 11),
    )
    actual = activity.top_active_posts(events, Schedule(10, 30, 10), k=2, window=10)
    expected = [(10, 1, 2, 2), (10, 2, 1, 1), (20, 1, 4, 1)]
    assert_rows_equal(
        actual.select("report_ts", "rank_no", "post_id", "n_recent"), expected
    )


def test_thread_statistics_and_orphan_grouping(spark):
    tree = [
        (1, 1, 9, None),
        (2, 1, 9, None),
        (5, 2, None, 1),
        (4, 2, None, 1),
        (6, 2, None, 1),
        (3, 3, None, 5),
    ]
    orphans = [
        (20, 1, 404, None),
        (19, 2, None, 20),
        (30, 1, None, 31),
        (31, 1, None, 30),
        (29, 2, None, 31),
    ]
    resolved = resolve(
        spark, [(9, 0)], [*tree, *orphans, (40, 1, None, 40), (50, 0, None, 3)]
    )
    assert_rows_equal(threads.thread_statistics(resolved), [(9, 6, 3, 3, 4, 3)])
    expected_groups = [
        (19, 2, 1, False),
        (29, 3, 1, True),
        (40, 1, 1, True),
        (50, 1, 1, False),
    ]
    assert_rows_equal(threads.orphan_threads(resolved), expected_groups)


def test_forum_activity_splits_days_at_midnight_and_counts_members(table):
    events = table(
        "kind post_id person_id ts",
        *[
            ("like", 1, 7, DAY - 1),
            ("reply", 1, 7, 5),
            ("like", 1, 8, 5),
            ("comment", 1, 8, DAY),
            ("like", 2, 7, 5),
        ],
    )
    posts = table("post_id forum_id ts", (1, 3, 0), (2, 404, 0))
    members = table("forum_id person_id", (3, 7), (3, 7))
    expected = [
        (3, date(1970, 1, 1), None, 1, 2, 0, 1, 2, 1),
        (3, date(1970, 1, 2), None, 0, 0, 1, 0, 1, 0),
    ]
    assert_rows_equal(
        rollups.forum_activity(
            events, posts, table("forum_id title", (3, None)), members
        ),
        expected,
    )


def test_place_activity_includes_unknown_places(table):
    posts = table("place_id person_id", (1, 7), (404, 7))
    comments = table("place_id person_id", (1, 7), (1, 8))
    places = table(
        "place_id place_name place_type", (1, "Here", "city"), (2, "Silent", "city")
    )
    expected = [(1, "Here", "city", 1, 2, 2), (404, None, None, 1, 0, 1)]
    assert_rows_equal(rollups.place_activity(posts, comments, places), expected)


def test_interest_tags_deduplicates_per_post_and_breaks_ties_by_lowest_id(table):
    events = table("post_id person_id", (1, 7), (1, 7), (2, 7), (3, 8))
    posts = table("post_id tags", (1, [6, 6, 9, None]), (2, [9, 5]), (3, []))
    assert_rows_equal(
        rollups.interest_tags(events, posts, k=2), [(7, 1, 9, 2), (7, 2, 5, 1)]
    )


def test_author_engagement_excludes_self_interactions(table):
    flagged = table("post_id person_id report_ts", (1, 7, 10), (2, 7, 20), (3, 8, 10))
    events = table("post_id person_id", (1, 7), (1, 9), (2, 9), (3, 8), (4, 9))
    assert_rows_equal(
        rollups.author_engagement(events, flagged),
        [(7, 2, 20, 2, 2, 1), (8, 1, 10, 1, 0, 0)],
    )


def test_dangling_references_ignores_nulls(spark, tmp_path):
    parents = [None, 1, 404, 404]
    rows_by_table = {
        "comment_events": [
            {"comment_id": 1, "reply_to_comment_id": parent} for parent in parents
        ]
    }
    for name in SCHEMAS:
        append_rows(tmp_path, name, rows_by_table.get(name, []))
    actual = rollups.dangling_references(Tables(spark, tmp_path).read)
    assert actual.count() == 14
    assert_rows_equal(
        actual.where("n_refs > 0"), [("comment_events.reply_to_comment_id", 3, 2, 1)]
    )


def test_candidate_in_multiple_forums_counts_once_per_report(table):
    people = table("person_id", (1,))
    members = table("forum_id person_id", (5, 1), (5, 2), (5, 3), (6, 3), (6, 4))
    graph = SocialGraph(people, members, table("person_id friend_id", (1, 2), (4, 1)))
    forums = table(
        "report_ts person_id forum_id",
        (10, 1, 5),
        (10, 1, 6),
        (650, 1, 5),
        (660, 1, None),
    )
    actual = follow.follow_candidates(forums, graph, people, Schedule(10, 900, 10))
    assert_rows_equal(actual, [(1, 3, 10, 650, 2), (1, 4, 10, 10, 1)])


def test_recommendations_are_removed_at_next_report_but_not_after_final_report(table):
    recommendations = table(
        "report_ts person_id candidate_id", (10, 1, 2), (20, 1, 2), (40, 1, 2)
    )
    expected = [(10, 1, 2, "added"), (30, 1, 2, "removed"), (40, 1, 2, "added")]
    assert_rows_equal(
        follow.recommendation_changes(recommendations, Schedule(10, 40, 10)), expected
    )


def test_holdout_recall_counts_held_out_friendships_at_their_recommended_rank(table):
    people = table("person_id", (1,), (9,), (4,))
    members = table("forum_id person_id", (5, 1), (5, 2), (5, 9))
    graph = SocialGraph(
        people, members, table("person_id friend_id", (1, 9), (9, 1), (4, 6), (9, 2))
    )
    assert_rows_equal(
        follow.holdout_recall(graph, k=3),
        [(1, 2, 1, 3, 1 / 3), (2, 1, 1, 3, 2 / 3), (3, 0, 0, 3, 2 / 3)],
    )
