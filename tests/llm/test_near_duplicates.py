import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal
from threadpulse.llm import near_duplicates
from threadpulse.llm.components import connected_components
from threadpulse.llm.near_duplicates import (
    SimilarityConfig,
    near_duplicate_classes,
    remove_near_duplicates,
)
from threadpulse.llm.parity_bitmaps import ShingleSketches, parity_bitmaps
from threadpulse.llm.probminhash import probability_jaccard, compute_signatures
from threadpulse.llm.words import count_shingles, split_words
from threadpulse.storage.scratch import create_literal_df

WEIGHTED_SETS = st.dictionaries(st.integers(0, 12), st.integers(1, 9), min_size=1).map(
    Counter
)


def shingles(text: str) -> Counter:
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[j], y[j]) for j in x | y)
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in weight_pairs.items())
        for (xi, yi), n in weight_pairs.items()
        if xi * yi
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def apply_random_edits(base: list[str], rng: random.Random, n_edits: int) -> list[str]:
    """Return a deliberately corrupted test copy of ``base`` with ``n_edits`` random words replaced."""
    positions = rng.sample(range(len(base)), n_edits)
    return [
        f"edit{rng.random()}" if position in positions else word
        for position, word in enumerate(base)
    ]


@given(WEIGHTED_SETS, WEIGHTED_SETS)
def test_probability_jaccard_matches_reference_and_respects_upper_bound(x, y):
    similarity = probability_jaccard(
        *np.array(sorted(x.items())).T, *np.array(sorted(y.items())).T
    )
    assert similarity == pytest.approx(reference_probability_jaccard(x, y))
    if x & y:
        unshared_ratio = sum(
            weights.total() / sum(weights[i] for i in x & y) - 1 for weights in (x, y)
        )
        assert similarity <= 1 / (1 + unshared_ratio) + 1e-12


@given(
    st.lists(
        st.lists(st.sampled_from(words("few", 40)), max_size=200).map(" ".join),
        min_size=2,
        max_size=4,
    )
)
def test_parity_bitmaps_never_underestimate_similarity(texts):
    shingle_counts = count_shingles(split_words(pa.array(texts)), 1)
    weighted_sets = [Counter(text.split() or [""]) for text in texts]
    sizes = {
        "size": list(map(len, weighted_sets)),
        "total": [counts.total() for counts in weighted_sets],
    }
    sketches = ShingleSketches.of(
        pa.table({"bitmap": parity_bitmaps(shingle_counts), **sizes})
    )
    exact = [
        reference_probability_jaccard(weighted_sets[0], other)
        for other in weighted_sets
    ]
    assert np.all(sketches.upper_bounds(0, sketches) >= np.array(exact) - 1e-12)


def test_signature_collision_rate_approximates_similarity():
    base = words("base", 200)
    texts = [
        base,
        base[:150],
        base + base[:60] * 6,
        apply_random_edits(base, random.Random(0), 8),
        words("other", 200),
        ["one"],
    ]
    texts = [" ".join(text) for text in texts]
    signatures = compute_signatures(
        count_shingles(split_words(pa.array(texts)), 5), 4096
    )
    for a, b in combinations(range(len(texts)), 2):
        expected = reference_probability_jaccard(shingles(texts[a]), shingles(texts[b]))
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.03
        )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [prose(1), "", "two words", prose(2, 30_000)]
    batch_signatures = compute_signatures(
        count_shingles(split_words(pa.array(texts)), 5), 192
    )
    for text, signature in zip(texts, batch_signatures):
        assert np.array_equal(
            compute_signatures(count_shingles(split_words(pa.array([text])), 5), 192)[
                0
            ],
            signature,
        )


@pytest.mark.parametrize("links_per_task", [10, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, 1001 + n) for n in range(200)]
        + [(5000, 5000)]
    )
    edges += [(rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(150)]
    actual = defaultdict(set)
    edges_df = create_literal_df(spark, edges, "left bigint, right bigint")
    for node, component in (
        connected_components(edges_df, links_per_task)
        .select("node", "component")
        .collect()
    ):
        actual[component].add(node)
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert all(expected[component] == members for component, members in actual.items())
    assert sum(map(len, actual.values())) == len(expected)


# Single-register bands produce large LSH buckets in which the initial pivots resolve few pairs.
@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(bands=8, band_size=1, tile_shingles=8000)],
)
def test_duplicate_classes_match_brute_force(spark, similarity):
    rng = random.Random(4)
    texts = [words(("family", seed), 100) for seed in range(3)] + [
        words("refrain", 20) * 6
    ]
    for _ in range(130):
        texts.append(
            apply_random_edits(rng.choice(texts), rng, rng.choice([0, 1, 2, 3, 3, 4]))
        )
    texts += [
        words("boilerplate", 80) + words(seed, rng.randint(6, 25)) for seed in range(50)
    ]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    weighted_sets = [shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(weighted_sets), 2)
        if reference_probability_jaccard(x, y) > 0.7999999
    ]
    expected = [
        (n, min(group), len(group), n == min(group))
        for n, group in reference_components(range(len(rows)), edges).items()
    ]
    assert 20 < sum(row[3] for row in expected) < 150
    assert_rows_equal(
        near_duplicate_classes(documents(spark, rows), similarity), expected
    )


@pytest.fixture
def compared(monkeypatch) -> dict[str, list[frozenset]]:
    """Record the node pairs sent for verification, keyed by stage (``pivots`` or ``tiles``)."""
    pairs_by_stage = {"pivots": [], "tiles": []}
    original_links = near_duplicates._links
    original_class_links = near_duplicates.class_links

    def record_pivot_pairs(pairs_df, *args):
        pairs_by_stage["pivots"] += map(frozenset, pairs_df.distinct().collect())
        return original_links(pairs_df, *args)

    def record_tile_pairs(candidates_df, *args):
        rows_by_tile_pair = defaultdict(list)
        for row in candidates_df.orderBy("node").collect():
            rows_by_tile_pair[
                row.family, row.bucket, row.first_tile, row.second_tile
            ].append(row)
        for tile_rows in rows_by_tile_pair.values():
            column_nodes = [row.node for row in tile_rows if row.marks is None]
            for row in tile_rows:
                positions = np.flatnonzero(
                    np.unpackbits(np.frombuffer(row.marks or b"", np.uint8))
                )
                pairs_by_stage["tiles"] += (
                    frozenset((row.node, column_nodes[position]))
                    for position in positions
                )
        return original_class_links(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", record_pivot_pairs)
    monkeypatch.setattr(near_duplicates, "class_links", record_tile_pairs)
    return pairs_by_stage


@pytest.mark.parametrize("gap", [7, 10, 14])
def test_verifies_few_pairs_without_repeats_for_templated_documents(
    spark, compared, gap
):
    choices = np.random.default_rng(gap).integers(0, 2, (1000, 24))
    template = words("form", 25 * gap)
    texts = [list(template) for _ in choices]
    for text, slot_choices in zip(texts, choices):
        text[gap::gap] = [
            f"slot{slot}choice{choice}" for slot, choice in enumerate(slot_choices)
        ]
    # No shingle spans two slots, so each differing slot leaves five unshared shingles in each document.
    n_unshared = 5 * (choices[:, None] != choices).sum(axis=2)
    n_shingles = len(template) - 4
    edges = np.argwhere(
        np.triu(5 * (n_shingles - n_unshared) >= 4 * (n_shingles + n_unshared), 1)
    ).tolist()
    expected = [
        (n, min(group), len(group), n == min(group))
        for n, group in reference_components(range(1000), edges).items()
    ]
    docs_df = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    assert_rows_equal(
        near_duplicate_classes(docs_df, SimilarityConfig(tile_shingles=1 << 16)),
        expected,
    )
    verified_pairs = compared["pivots"] + compared["tiles"]
    assert len(set(verified_pairs)) == len(verified_pairs) < 0.06 * 1000 * 999 / 2


def test_large_classes_and_shared_boilerplate_need_few_comparisons_per_document(
    spark, compared
):
    rng, base = random.Random(5), words("crowd", 200)
    texts = [base] * 1000 + [apply_random_edits(base, rng, 2) for _ in range(1500)]
    texts += [words("boilerplate", 100) + words(seed, 20) for seed in range(1500)]
    classes_df = near_duplicate_classes(
        documents(
            spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
        )
    )
    assert_rows_equal(
        classes_df.groupBy("class_size").count(), [(2500, 2500), (1, 1500)]
    )
    assert sum(map(len, compared.values())) < 8 * 3000


def test_near_misses_are_not_compared_with_every_member_of_large_class(spark, compared):
    rng, base = random.Random(6), words("crowd", 150)
    duplicates = [apply_random_edits(base, rng, 1) for _ in range(1000)]
    near_misses = [
        [
            "the" if position % 30 == offset else word
            for position, word in enumerate(base)
        ]
        for offset in range(5, 25)
    ]
    near_misses = [[*a[:75], *b[75:]] for a in near_misses for b in near_misses]
    rows = [
        (doc_id, " ".join(text)) for doc_id, text in enumerate(duplicates + near_misses)
    ]
    classes_df = near_duplicate_classes(documents(spark, rows))
    assert_rows_equal(
        classes_df.where("class_id = 0").selectExpr("count(*)", "max(doc_id)"),
        [(1000, 999)],
    )
    assert len(compared["tiles"]) < len(near_misses) * len(duplicates) / 20


def test_deduplicates_edge_case_rows_to_one_per_class(spark):
    long_text = EDGE_CASE_ROWS[-2][1]
    duplicates = [
        (9100, prose("no id").upper()),
        (9101, f"{long_text} and more"),
        (9102, "a b"),
        (9103, "A  b"),
        (1, "a"),
    ]
    input_df = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS + duplicates))
    expected_ids = [
        (i,)
        for i in (9001, None, 9004, 9005, 9005, -(2**63), 9006, 9100, 9101, 9102, 1)
    ]
    classes_df = near_duplicate_classes(input_df)
    assert classes_df.count() == input_df.count()
    assert_rows_equal(classes_df.where("keep").select("doc_id"), expected_ids)
    deduplicated_df = remove_near_duplicates(input_df)
    assert_rows_equal(deduplicated_df.select("doc_id"), expected_ids)
    assert_columns_preserved(deduplicated_df, input_df)
