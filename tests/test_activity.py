"""Test the closed-form activity operators against a naive tick-by-tick reference implementation."""

import random
from collections import defaultdict

import pytest

from tests.support import assert_rows_equal
from threadpulse.functions.time import TimeGrid, Schedule
from threadpulse.operators import activity
from threadpulse.storage.scratch import create_literal_df

LOG_SCHEMA = "ts bigint, person_id bigint, post_id bigint, kind string"


def test_retains_engaged_users_while_post_is_active(spark):
    comments = [
        (16, 1, 2),
        (16, 0, 5),
        (17, 0, 5),
        (22, 0, 5),
        (23, 0, 11),
        (23, 2, 10),
        (25, 0, 10),
        (26, 0, 11),
    ]
    likes = [(16, 3, 1), (22, 0, 3), (27, 0, 3)]
    log_df = create_literal_df(
        spark, [(*event, "like") for event in comments + likes], LOG_SCHEMA
    )
    expected = {
        20: [(1, 3), (2, 1), (5, 0)],
        25: [(1, 3), (2, 1), (3, 0), (5, 0), (10, 2), (11, 0)],
        30: [(3, 0), (5, 0), (10, 0), (10, 2), (11, 0)],
    }
    for tick, expected_rows in expected.items():
        assert_rows_equal(
            activity.active_post_people(log_df, tick, window=10).select(
                "post_id", "person_id"
            ),
            expected_rows,
        )


@pytest.mark.parametrize("window", [10, 23, 60])
def test_reports_match_tick_by_tick_reference(spark, window):
    rng = random.Random(window)
    kinds = ["like", "comment", "reply"]
    events = [
        (
            rng.randrange(-20, 200),
            rng.randrange(6),
            rng.randrange(40),
            rng.choice(kinds),
        )
        for _ in range(400)
    ]
    tick_grid = TimeGrid(2, 5)
    schedule = Schedule(first=17, last=197, period=15)

    events_by_post = defaultdict(list)
    expired_posts = set()
    expected = defaultdict(list)
    for tick in range(-18, schedule.last + 1, tick_grid.period):
        expired_posts |= {
            post_id
            for post_id, rows in events_by_post.items()
            if max(rows)[0] <= tick - window
        }
        for ts, person_id, post_id, kind in events:
            if tick - tick_grid.period <= ts < tick:
                events_by_post[post_id].append((ts, person_id, kind))
        for post_id, rows in events_by_post.items():
            recent_users = {
                person_id for ts, person_id, _ in rows if ts > tick - window
            }
            if recent_users and tick in schedule.times():
                timestamps, person_ids, row_kinds = zip(*rows)
                prior_users = {
                    person_id for ts, person_id, _ in rows if ts <= tick - window
                }
                expected["active"].append((tick, post_id, max(timestamps)))
                expected["counts"].append(
                    (
                        tick,
                        post_id,
                        row_kinds.count("comment"),
                        row_kinds.count("reply"),
                    )
                )
                expected["engaged"].append((tick, post_id, len(set(person_ids))))
                expected["windowed"].append(
                    (tick, post_id, len(recent_users), len(recent_users - prior_users))
                )
                if post_id not in expired_posts:
                    expected["sticky"].append((tick, post_id, max(timestamps)))

    log_df = create_literal_df(spark, events, LOG_SCHEMA)
    assert_rows_equal(
        activity.active_posts(log_df, schedule, window), expected["active"]
    )
    assert_rows_equal(
        activity.active_posts_sticky(log_df, tick_grid, schedule, window),
        expected["sticky"],
    )
    assert_rows_equal(
        activity.post_counts(log_df, schedule, window), expected["counts"]
    )
    assert_rows_equal(
        activity.engaged_users(log_df, schedule, window), expected["engaged"]
    )
    assert_rows_equal(
        activity.engaged_users_windowed(log_df, schedule, window), expected["windowed"]
    )
