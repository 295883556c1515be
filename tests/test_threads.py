import random

import pytest

from tests.support import assert_rows_equal
from threadpulse.functions.time import TimeGrid
from threadpulse.operators import ancestry, threads
from threadpulse.storage.scratch import create_literal_df

NODE_SCHEMA = "node bigint, up bigint, label bigint"


def resolve(spark, posts, comments, tick_seconds=5):
    """Resolve threads for comments given as (comment_id, ts, reply_to_post_id, reply_to_comment_id) tuples."""
    schema = "comment_id bigint, ts bigint, reply_to_post_id bigint, reply_to_comment_id bigint, person_id bigint"
    comments_df = create_literal_df(
        spark, [(*comment, 1) for comment in comments], schema
    )
    return threads.resolve_threads(
        comments_df,
        create_literal_df(spark, posts, "post_id bigint, ts bigint"),
        TimeGrid(0, tick_seconds),
    )


def walk_ancestors(parents, node):
    path = [node]
    while parents[path[-1]] is not None and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("broadcast_rows", [0, 150, ancestry.BROADCAST_ROWS])
@pytest.mark.parametrize("chain", [64, 65])
def test_root_labels_propagate_to_any_depth_with_shuffle_and_broadcast_joins(
    spark, broadcast_rows, chain
):
    rng = random.Random(chain)
    parents = {
        node: rng.choice([None, *rng.sample(range(200), 5)]) for node in range(200)
    }
    parents |= {
        -1: None,
        **{-node - 1: -node for node in range(1, chain)},
        300: 300,
        301: 302,
        302: 301,
        303: 302,
    }
    nodes_df = create_literal_df(
        spark,
        [
            (node, parent, node if parent is None else None)
            for node, parent in parents.items()
        ],
        NODE_SCHEMA,
    )
    actual_df = ancestry.propagate_root_labels(nodes_df, broadcast_rows)
    paths = [walk_ancestors(parents, node) for node in parents]
    expected_rooted = [
        (path[0], path[-1], len(path)) for path in paths if parents[path[-1]] is None
    ]
    expected_cyclic = [
        (path[0], None) for path in paths if parents[path[-1]] is not None
    ]
    assert_rows_equal(
        actual_df.where("up IS NULL").select("node", "label", "depth"), expected_rooted
    )
    assert_rows_equal(
        actual_df.where("up IS NOT NULL").select("node", "label"), expected_cyclic
    )


@pytest.mark.parametrize("broadcast_rows", [0, ancestry.BROADCAST_ROWS])
def test_each_cycle_has_one_representative_despite_smaller_descendant_ids(
    spark, broadcast_rows
):
    cycle = random.Random(4).sample(range(100, 170), 70)
    edges = [*zip(cycle, cycle[1:] + cycle[:1]), (1, 2), (2, cycle[5]), (7, 7), (3, 7)]
    nodes_df = create_literal_df(spark, edges, "node bigint, up bigint")
    assert_rows_equal(
        ancestry.find_cycle_representatives(nodes_df, broadcast_rows), [(100,), (7,)]
    )


def test_comments_link_to_posts_within_and_across_ticks(spark):
    comments = [
        (1, 5, 1, None),
        (2, 5, 3, None),
        (3, 6, None, 2),
        (4, 11, None, 1),
        (5, 12, None, 3),
        (6, 13, None, 2),
    ]
    actual_df = resolve(spark, [(1, 7), (2, 7), (3, 7)], comments)
    assert_rows_equal(
        actual_df.select("comment_id", "post_id"),
        [(1, 1), (2, 3), (3, 3), (4, 1), (5, 3), (6, 3)],
    )


def test_unlinked_comments_have_expected_reason(spark):
    expected = {
        (1, 12, 1, 99): None,
        (2, 10, None, 1): None,
        (3, 13, None, 2): None,
        (4, 13, None, 3): None,
        (5, 12, None, 3): "before_parent",
        (6, 9, 1, None): "before_parent",
        (7, 20, None, None): "no_parent",
        (8, 20, 2, 1): "unknown_post",
        (9, 20, None, 99): "unknown_comment",
        (10, 20, None, 5): "parent_unlinked",
        (11, 20, None, 11): "parent_unlinked",
    }
    actual_df = resolve(spark, [(1, 14)], expected)
    assert_rows_equal(
        actual_df.select("comment_id", "reason"),
        [(comment[0], reason) for comment, reason in expected.items()],
    )
