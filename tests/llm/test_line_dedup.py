import random
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal
from threadpulse.llm import line_dedup
from threadpulse.llm.line_dedup import compute_keep_bitmaps, remove_repeated_lines

FOOTER = "All rights reserved by the owners of this Édition"


def brute_force(rows):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id is not None, doc_id))

    def should_keep(doc_id, line):
        doc_keys = docs_by_line[normalize(line)]
        return (
            len(normalize(line)) < 40 or len(doc_keys) < 5 or max(doc_keys)[1] == doc_id
        )

    return [
        (
            i,
            text
            and "\n".join(line for line in text.split("\n") if should_keep(i, line)),
        )
        for i, text in rows
    ]


@pytest.mark.parametrize("ranges", [1, 16, 101])
def test_matches_brute_force_regardless_of_range_partition_boundaries(
    spark, configure, ranges
):
    configure(
        {
            "spark.sql.shuffle.partitions": ranges,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(1)
    variants = [
        FOOTER,
        f" \t{FOOTER}\r",
        FOOTER.upper(),
        FOOTER.lower(),
        f"\u00a0{FOOTER}",
        "😀" * 39,
        "😀" * 40,
        "",
    ]
    line_pool = variants * 30 + [prose(seed, 12) for seed in range(300)]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.choice([1, 3, 8]))))
        for doc_id in range(400)
    ]
    rows += [
        (500, "\n".join(rng.choices(line_pool, k=700))),
        (None, FOOTER),
        (7, FOOTER),
        (7, FOOTER),
        *EDGE_CASE_ROWS,
    ]
    assert_rows_equal(
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text"),
        brute_force(rows),
    )


@pytest.mark.parametrize("n_ids", [3000, 1])
def test_skewed_line_is_spread_across_partitions(spark, monkeypatch, configure, n_ids):
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    captured_dfs = []
    original_dropped = line_dedup._dropped
    monkeypatch.setattr(
        line_dedup,
        "_dropped",
        lambda df, min_docs: captured_dfs.append(df) or original_dropped(df, min_docs),
    )
    rows = [(i % n_ids, prose(i, 12) if i % 3 else FOOTER) for i in range(3000)]
    assert_rows_equal(
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text"),
        brute_force(rows),
    )
    run_lengths = [
        row["count"]
        for row in captured_dfs[0]
        .groupBy("range", "high")
        .count()
        .where("count > 1")
        .collect()
    ]
    assert len(run_lengths) >= 7 and max(run_lengths) < 250


def test_threshold_counts_distinct_documents_not_occurrences(spark):
    four_docs = [(doc_id, f"{FOOTER}\n{FOOTER}") for doc_id in (1, 2, 3, 4, 4)]
    assert_rows_equal(
        remove_repeated_lines(documents(spark, four_docs)).select("doc_id", "text"),
        four_docs,
    )
    result_df = remove_repeated_lines(
        documents(spark, [*four_docs, (None, FOOTER)])
    ).select("doc_id", "text", "n_chars")
    assert_rows_equal(
        result_df,
        [
            (None, "", 0),
            (1, "", 0),
            (2, "", 0),
            (3, "", 0),
            *[(*four_docs[-1], len(four_docs[-1][1]))] * 2,
        ],
    )


def test_keep_bitmaps_omit_words_with_no_dropped_lines(spark):
    lines = ["short"] * 200
    lines[0] = lines[130] = lines[191] = FOOTER
    rows = [(0, "\n".join(lines)), *((doc_id, FOOTER) for doc_id in range(1, 5))]
    bitmaps = compute_keep_bitmaps(documents(spark, rows)).collect()
    actual = {row.doc_id: (row.n_lines, row.n_dropped, row.keep) for row in bitmaps}
    assert actual[0] == (200, 3, {0: ~1, 2: 2**63 - 1 - 4})
    assert actual[4] == (1, 0, {})


def test_preserves_extra_columns(spark):
    input_df = add_conflicting_columns(
        documents(spark, [(doc_id, f"a\n{FOOTER}") for doc_id in range(6)])
    )
    assert_columns_preserved(remove_repeated_lines(input_df), input_df)
