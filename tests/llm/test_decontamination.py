import random
from itertools import combinations

import pytest
import regex

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal
from threadpulse.llm.decontamination import (
    BenchmarkIndex,
    OverlapRule,
    find_benchmark_overlaps,
    flag_contamination,
    remove_contaminated,
)
from threadpulse.storage.scratch import create_literal_df


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def brute_force(rows, items):
    overlaps = set()
    for doc_id, text in rows:
        doc_words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        for item_id, item in items:
            item_words = item.split()
            size = min(len(item_words), 13)
            for i in range(len(doc_words) - size + 1):
                for j in range(len(item_words) - size + 1):
                    mismatches = sum(
                        a != b
                        for a, b in zip(
                            doc_words[i : i + size], item_words[j : j + size]
                        )
                    )
                    if mismatches <= (2 if size == 13 else 1 if size >= 10 else 0):
                        overlaps.add((doc_id, item_id, i, size, mismatches))
    return list(overlaps)


# With crowd=0, every seed is treated as a high-frequency seed.
@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(crowd=0)])
def test_seed_search_matches_brute_force(spark, rule):
    rng = random.Random(2)
    sizes = [7, 8, 12, 13, 14, 30, 1, 3, 6]
    items = [
        (item_id, " ".join(words(("item", item_id), size)))
        for item_id, size in enumerate(sizes)
    ]
    items.append((len(items), items[5][1]))
    rows = []
    for doc_id in range(400):
        passage = rng.choice(items)[1].split()[rng.choice([0, 0, 2]) :]
        for pos in rng.sample(
            range(len(passage)), min(len(passage), rng.choice([0, 1, 2, 3, 5]))
        ):
            passage[pos] = "replaced"
        padding = [words((doc_id, side), rng.choice([0, 1, 20])) for side in "ab"]
        rows.append(
            (
                doc_id,
                rng.choice([" ", ", ", "\n"]).join(
                    [*padding[0], *map(str.upper, passage), *padding[1]]
                ),
            )
        )
    expected = brute_force(rows, items)
    assert {row[4] for row in expected} == {0, 1, 2} and {
        row[1] for row in expected
    } == set(range(len(items)))
    assert_rows_equal(
        find_benchmark_overlaps(
            documents(spark, rows), benchmark(spark, items), rule
        ).drop("text_hash"),
        expected,
    )


def make_items_with_shared_prompt(seed, count, prompt_words=8):
    prompt = words("prompt", prompt_words)
    return [
        (item_id, " ".join([*prompt, *words((seed, item_id), 10)]))
        for item_id in range(count)
    ]


def test_shared_prompt_hits_scale_linearly_with_document_count(spark):
    def count_hits(count):
        index = BenchmarkIndex(
            benchmark(spark, make_items_with_shared_prompt("item", count))
        )
        return index.hits(
            documents(spark, make_items_with_shared_prompt("clean", count))
        ).count()

    # Two seeds fall within the prompt. A third extends one word past it and occasionally matches by chance.
    assert all(2 * count <= count_hits(count) < 3 * count for count in (200, 400, 800))


def test_shared_prompt_overlaps_are_reported_for_every_matching_item(spark):
    items = make_items_with_shared_prompt("item", 30)
    items += [
        (100 + item_id, text)
        for item_id, text in make_items_with_shared_prompt("wordy", 10, prompt_words=11)
    ]
    # The modified copies are synthetic test data.
    contaminated_rows = []
    for item_id, text in items:
        positions = (8, 11) if item_id < 100 else (11, 12)
        contaminated_rows.append(
            (
                item_id,
                " ".join(
                    "replaced" if pos in positions else w
                    for pos, w in enumerate(text.split()[:13])
                ),
            )
        )
    rows = [
        *contaminated_rows[::5],
        *(
            (200 + item_id, text)
            for item_id, text in make_items_with_shared_prompt("clean", 10)
        ),
    ]
    expected = brute_force(rows, items)
    assert {row[1] for row in expected if row[0] == 100} == set(range(100, 110))
    assert {row[0] for row in expected} == {
        doc_id for doc_id, _ in contaminated_rows[::5]
    }
    assert_rows_equal(
        find_benchmark_overlaps(documents(spark, rows), benchmark(spark, items)).drop(
            "text_hash"
        ),
        expected,
    )


def test_items_of_ten_to_twelve_words_match_with_any_single_substitution(spark):
    items = [(size, " ".join(words(("short", size), size))) for size in range(9, 13)]
    rows, expected = [], []
    # The modified copies are synthetic test data.
    for size, item in items:
        for positions in (*combinations(range(size), 1), *combinations(range(size), 2)):
            if size >= 10 and len(positions) == 1:
                expected.append((len(rows), size, 0, size, 1))
            passage = [
                "replaced" if pos in positions else word
                for pos, word in enumerate(item.split())
            ]
            rows.append((len(rows), " ".join(passage)))
    assert_rows_equal(
        find_benchmark_overlaps(documents(spark, rows), benchmark(spark, items)).drop(
            "text_hash"
        ),
        expected,
    )


def test_rejects_masks_that_could_miss_a_short_item():
    with pytest.raises(ValueError, match="no mask hits an overlap of 10"):
        OverlapRule(masks=("1111101", "1011000111"))


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask"):
        OverlapRule(masks=("1111111",))


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    item = prose("item", 24)
    null_id_item = prose("nameless item", 24)
    benchmark_df = add_conflicting_columns(
        benchmark(
            spark,
            [(5, item), (3, item), (3, item), (1, None), (2, ""), (None, null_id_item)],
        )
    )
    contaminated_rows = [
        (1, f"{prose('long', 50_000)} {item}"),
        (None, item),
        (9005, item),
        (9005, item),
        (2, null_id_item),
    ]
    input_df = add_conflicting_columns(
        documents(spark, contaminated_rows + EDGE_CASE_ROWS)
    )
    expected = [
        (1, True, 12, 3, 50_000),
        (None, True, 12, 3, 0),
        *[(9005, True, 12, 3, 0)] * 2,
        (2, True, 12, None, 0),
    ]
    expected = [(*row, 13) for row in expected] + [
        (i, False, 0, None, None, None) for i, _ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(flag_contamination(input_df, benchmark_df), expected)
    clean_df = remove_contaminated(input_df, benchmark_df)
    assert_rows_equal(clean_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert_columns_preserved(clean_df, input_df)


def test_empty_benchmark_removes_nothing(spark):
    assert remove_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
