"""Compare overlap scores with a brute-force reference, using low skew thresholds to exercise every code path."""

import itertools
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.support import assert_rows_equal, to_multiset, run_duckdb_query
from threadpulse.jobs import models
from threadpulse.operators import follow, overlap
from threadpulse.operators.graph import SkewThresholds, SocialGraph
from threadpulse.operators.hubs import Hubs
from threadpulse.operators.overlap import Overlaps, shared_group_counts
from threadpulse.operators.score_weights import fit_score_weights
from threadpulse.plans.graph import follow_score_fit
from threadpulse.plans.graph_sql import OVERLAP_HISTOGRAM_SQL
from threadpulse.storage.scratch import create_literal_df

ALL_PERSON_IDS = range(-3, 70)
KNOWN_PERSON_IDS = [person for person in ALL_PERSON_IDS if person % 9]

LIMITS = {
    "no hubs": SkewThresholds(),
    "narrow profiles": SkewThresholds(group_size=14),
    "some wide profiles and busy people": SkewThresholds(
        group_size=8, person_groups=7, profile_hubs=3, lane_size=2
    ),
    "only hubs and wide profiles": SkewThresholds(
        group_size=1, profile_hubs=0, lanes=2, core_hubs=5
    ),
}


class ReferenceSocialGraph:
    def __init__(self, spark):
        rng = random.Random(5)

        def sample_zipf(ids, size_limit):
            return set(
                rng.choices(
                    ids,
                    [1 / (rank + 1) for rank in range(len(ids))],
                    k=rng.randrange(size_limit),
                )
            )

        self.forums = {person: sample_zipf(range(20), 7) for person in ALL_PERSON_IDS}
        self.friends = {
            person: (
                sample_zipf(ALL_PERSON_IDS, 9) if person in KNOWN_PERSON_IDS else set()
            )
            for person in ALL_PERSON_IDS
        }
        self.friends[1] = set(ALL_PERSON_IDS[:60])
        self.interests = {
            person: sample_zipf(range(20), 3) for person in ALL_PERSON_IDS
        }

        def to_edges_df(ids_by_person, id_col):
            rows = [
                (person, value)
                for person, values in ids_by_person.items()
                for value in values
            ]
            return create_literal_df(spark, rows, f"person_id bigint, {id_col} bigint")

        people = create_literal_df(
            spark, [(person,) for person in KNOWN_PERSON_IDS], "person_id bigint"
        )
        self.graph = SocialGraph(
            people,
            to_edges_df(self.forums, "forum_id"),
            to_edges_df(self.friends, "friend_id"),
        )
        self.interest_table = to_edges_df(self.interests, "forum_id")

    def overlap(self, a, b):
        return len(self.forums[a] & self.forums[b]), len(
            self.friends[a] & self.friends[b]
        )

    def best(self, person, is_eligible, k):
        non_friends = [
            other
            for other in ALL_PERSON_IDS
            if other != person and other not in self.friends[person]
        ]
        scored = [
            (other, *self.overlap(person, other))
            for other in non_friends
            if is_eligible(other)
        ]
        ranked = sorted(
            (row for row in scored if sum(row[1:])),
            key=lambda row: (-sum(row[1:]), row[0]),
        )
        return [
            (person, rank, *row, sum(row[1:])) for rank, row in enumerate(ranked[:k], 1)
        ]


@pytest.fixture(scope="module")
def world(spark):
    return ReferenceSocialGraph(spark)


@pytest.fixture(params=LIMITS)
def limits(request):
    return LIMITS[request.param]


def test_recommendations_without_interest_filter(world, limits):
    expected = [
        row
        for person in KNOWN_PERSON_IDS
        for row in world.best(person, lambda _: True, k=3)
    ]
    assert_rows_equal(
        follow.recommend_everyone(world.graph, k=3, limits=limits), expected
    )


def test_recommendations_with_interest_filter(world, limits):
    def get_expected_rows(person):
        return world.best(
            person, lambda other: world.forums[other] & world.interests[person], k=3
        )

    actual = follow.recommend_everyone(
        world.graph, world.interest_table, k=3, limits=limits
    )
    assert_rows_equal(
        actual,
        [row for person in KNOWN_PERSON_IDS for row in get_expected_rows(person)],
    )


def test_recommendations_are_unchanged_when_carried_forums_limit_is_exceeded(
    world, limits
):
    def get_expected_rows(person):
        return world.best(
            person, lambda other: world.forums[other] & world.interests[person], k=3
        )

    actual = follow.recommend_everyone(
        world.graph, world.interest_table, k=3, limits=replace(limits, carried_forums=4)
    )
    assert_rows_equal(
        actual,
        [row for person in KNOWN_PERSON_IDS for row in get_expected_rows(person)],
    )


@pytest.mark.parametrize("n_roamers", [0, 1])
def test_forum_join_only_includes_pairs_with_a_person_over_the_forum_limit(
    spark, monkeypatch, n_roamers
):
    join_input_counts = []
    original_lookup = overlap.lookup

    def lookup_spy(facts, table, *args):
        if {"person_id", "candidate_id", "forum_id"} <= set(facts.columns):
            join_input_counts.append(facts.count())
        return original_lookup(facts, table, *args)

    monkeypatch.setattr(overlap, "lookup", lookup_spy)
    graph, _ = crowd(spark, 100, [1, 1, 1])
    interests = [
        (person, -forum)
        for person in range(100)
        for forum in range(200 if person < n_roamers else 1)
    ]
    actual = follow.recommend_everyone(
        graph,
        create_literal_df(spark, interests, "person_id bigint, forum_id bigint"),
        k=1,
    )
    assert_rows_equal(
        actual, [(person, 1, int(person == 0), 3, 0, 3) for person in range(100)]
    )
    # A person over the forum limit pairs with 99 others in both directions, and each candidate has three forums.
    assert sum(join_input_counts) == n_roamers * 2 * 99 * 3


def test_histogram_counts_every_ordered_pair(world, limits):
    pairs = [
        (a, b)
        for a in KNOWN_PERSON_IDS
        for b in ALL_PERSON_IDS
        if a != b and sum(world.overlap(a, b))
    ]
    expected = Counter((*world.overlap(a, b), b in world.friends[a]) for a, b in pairs)
    assert_rows_equal(
        Overlaps(world.graph, limits).histogram(),
        [(*bin_key, n) for bin_key, n in expected.items()],
    )


def test_shared_group_counts_returns_all_pairs_regardless_of_tiling(world, limits):
    pairs = [
        (a, b, world.overlap(a, b)[0])
        for a, b in itertools.combinations(ALL_PERSON_IDS, 2)
    ]
    actual = shared_group_counts(
        world.graph.memberships, "forum_id", "n_forums", limits
    )
    assert_rows_equal(actual, [pair for pair in pairs if pair[2]])


def test_banned_candidates_are_replaced_once_ban_takes_effect(spark, world):
    bans = {other: other % 4 for other in ALL_PERSON_IDS if other % 5}
    forums = [
        (report, person, forum)
        for report in range(4)
        for person in KNOWN_PERSON_IDS
        for forum in world.interests[person]
    ]

    def get_expected_rows(report, person):
        def is_eligible(other):
            return world.forums[other] & world.interests[person] and report < bans.get(
                other, 99
            )

        return [(report, *row) for row in world.best(person, is_eligible, k=5)]

    bans_df = create_literal_df(
        spark, bans.items(), "candidate_id bigint, banned_from bigint"
    )
    actual = follow.recommendations(
        create_literal_df(
            spark, forums, "report_ts bigint, person_id bigint, forum_id bigint"
        ),
        follow.shortlists(world.graph, world.graph.people, bans=bans_df),
    )
    assert_rows_equal(
        actual,
        [
            row
            for report in range(4)
            for person in KNOWN_PERSON_IDS
            for row in get_expected_rows(report, person)
        ],
    )


def test_large_groups_avoid_pair_explosion(spark):
    """Enumerating all pairs in these two groups would produce twelve billion rows."""
    n = 100_000
    people = spark.range(n).toDF("person_id")
    friendships = people.where("person_id % 2 = 0").selectExpr(
        "person_id", "0L AS friend_id"
    )
    graph = SocialGraph(
        people, people.selectExpr("7L AS forum_id", "person_id"), friendships
    )
    candidate_counts = (
        follow.recommend_everyone(graph, k=1).groupBy("candidate_id", "score").count()
    )
    assert_rows_equal(candidate_counts, [(2, 2, n // 2 - 1), (4, 2, 1), (0, 1, n // 2)])
    assert sum(row[-1] for row in to_multiset(Overlaps(graph).histogram())) == n * (
        n - 1
    )


def crowd(spark, n_people: int, membership_probs):
    """Return a random graph with the given per-forum membership probabilities and its shared-forum count matrix."""
    is_member = (
        np.random.default_rng(1).random((n_people, len(membership_probs)))
        < membership_probs
    )
    members = create_literal_df(
        spark, np.argwhere(is_member).tolist(), "person_id bigint, forum_id bigint"
    )
    empty_friendships = create_literal_df(
        spark, [], "person_id bigint, friend_id bigint"
    )
    shared_counts = is_member.astype(int) @ is_member.T
    np.fill_diagonal(shared_counts, 0)
    return (
        SocialGraph(
            spark.range(n_people).toDF("person_id"), members, empty_friendships
        ),
        shared_counts,
    )


@pytest.mark.parametrize(
    ("shares", "most_compared"),
    [([0.62] * 24, 0.4), (0.9 * 0.88 ** np.arange(30), 0.3), ([0.1] * 100, 1)],
    ids=["dense", "skewed", "more hubs than bits"],
)
def test_wide_profiles_are_ranked_exactly_and_signatures_prune_pairs(
    spark, monkeypatch, shares, most_compared
):
    compared_pairs = []
    original_promising = Hubs._promising

    def promising_spy(*args):
        compared_pairs.append(original_promising(*args))
        return compared_pairs[-1]

    monkeypatch.setattr(Hubs, "_promising", promising_spy)
    graph, shared_counts = crowd(spark, 1200, shares)
    top_ids = np.argsort(-shared_counts, axis=1, kind="stable")[:, :5].tolist()
    expected = [
        (a, rank, b, shared_counts[a, b])
        for a in range(1200)
        for rank, b in enumerate(top_ids[a], 1)
        if shared_counts[a, b]
    ]
    limits = SkewThresholds(group_size=5, profile_hubs=4, lanes=4)
    actual = follow.recommend_everyone(graph, limits=limits)
    assert_rows_equal(
        actual.select("person_id", "rank_no", "candidate_id", "score"), expected
    )
    assert compared_pairs[0].count() < most_compared * np.count_nonzero(shared_counts)
    expected_bins = zip(
        *np.unique(shared_counts[shared_counts > 0], return_counts=True)
    )
    assert_rows_equal(
        Overlaps(graph, limits).histogram().select("n_forums", "n_pairs"),
        list(expected_bins),
    )


def test_fitted_weights_maximize_likelihood(spark, any_folder):
    histogram = (
        run_duckdb_query(any_folder, OVERLAP_HISTOGRAM_SQL)
        .to_pandas()
        .assign(intercept=1)
    )
    fit = follow_score_fit(spark, any_folder).toArrow().to_pandas()
    features = histogram[fit.term].to_numpy()
    predicted = 1 / (1 + np.exp(-features @ fit.weight.to_numpy()))
    assert (
        np.abs(features.T @ (histogram.n_pairs * (histogram.listed - predicted))).max()
        < 1e-6
    )
    assert set(zip(fit.n_examples, fit.n_positive)) == {
        (histogram.n_pairs.sum(), histogram.n_pairs[histogram.listed].sum())
    }


@pytest.mark.parametrize(
    "cells", [[], [(1, 0, False, 9)], [(1, 0, False, 9), (3, 1, True, 2)]]
)
def test_fit_without_optimum_terminates_and_reports_non_convergence(
    spark, tmp_path, cells
):
    histogram = create_literal_df(
        spark,
        cells,
        "n_forums bigint, n_friends bigint, listed boolean, n_pairs bigint",
    )
    stored = models.save_score_weights(fit_score_weights(histogram), tmp_path).collect()
    assert np.isfinite([row.weight for row in stored]).sum() == 3 and not any(
        row.converged for row in stored
    )
    with pytest.raises(ValueError, match="not converged"):
        models.load_score_weights(spark, tmp_path)
