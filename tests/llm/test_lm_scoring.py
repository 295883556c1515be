import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, documents, add_conflicting_columns, words
from threadpulse.llm import lm_scoring, queries, varints
from threadpulse.llm.arrays import sizes_to_offsets
from threadpulse.llm.lm_scoring import cross_entropy_difference
from threadpulse.storage.scratch import create_literal_df


def brute_force(rows, target_ids):
    """Compute leave-one-out losses by refitting the target and corpus models without each document."""
    doc_tokens = [(text or "").lower().split() for _, text in rows]
    vocabulary = {
        word
        for word, count in Counter(
            word for tokens in doc_tokens for word in tokens
        ).items()
        if count > 1
    }
    doc_tokens = [
        [word if word in vocabulary else "<unknown>" for word in tokens] + ["<end>"]
        for tokens in doc_tokens
    ]
    bigrams = [list(zip(["<end>", *tokens], tokens)) for tokens in doc_tokens]
    uniform_prob = 1 / (len(vocabulary) + 2)

    def compute_loss(held_out, train_indices):
        bigram_counts = Counter(
            pair for i in train_indices if i != held_out for pair in bigrams[i]
        )
        unigram_counts = Counter(
            word for i in train_indices if i != held_out for word in doc_tokens[i]
        )
        total, bits = unigram_counts.total(), 0
        for prev_word, word in bigrams[held_out]:
            unigram_prob = unigram_counts[word] / total if total else uniform_prob
            bigram_prob = (
                bigram_counts[prev_word, word] / unigram_counts[prev_word]
                if unigram_counts[prev_word]
                else unigram_prob
            )
            bits -= math.log2(
                0.5 * bigram_prob + 0.49 * unigram_prob + 0.01 * uniform_prob
            )
        return bits / len(doc_tokens[held_out])

    target_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and doc_id in target_ids
    ]
    return [
        (
            row[0],
            len(doc_tokens[n]),
            compute_loss(n, target_indices),
            compute_loss(n, range(len(rows))),
        )
        for n, row in enumerate(rows)
    ]


def ordered(rows):
    return sorted(
        map(tuple, rows), key=lambda row: (str(row[0]), row[1], round(row[3], 6))
    )


@pytest.mark.parametrize("target", [[*range(0, 30, 3), 0, None, 9004, 9001, 777], []])
def test_losses_match_leave_one_out_models(spark, monkeypatch, target):
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_SHARD", 5000)
    rng = random.Random(6)
    vocabulary = words("few", 25)
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randint(1, 80))))
        for doc_id in range(30)
    ] + EDGE_CASE_ROWS
    target_df = create_literal_df(
        spark, [(doc_id,) for doc_id in target], "doc_id bigint"
    )
    actual = ordered(
        cross_entropy_difference(
            add_conflicting_columns(documents(spark, rows)),
            add_conflicting_columns(target_df),
        ).collect()
    )
    for row, expected in zip(actual, ordered(brute_force(rows, target)), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(
            (*expected[2:], expected[2] - expected[3]), abs=1e-9
        )


def assert_matches_brute_force(spark, rows, target_ids, **options):
    target_df = create_literal_df(
        spark, [(doc_id,) for doc_id in target_ids], "doc_id bigint"
    )
    actual = ordered(
        cross_entropy_difference(documents(spark, rows), target_df, **options).collect()
    )
    for row, expected in zip(
        actual, ordered(brute_force(rows, target_ids)), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:4] == pytest.approx(expected[2:], abs=1e-9)


def test_rare_word_counts_are_exact_in_large_corpus(spark):
    rows = [
        (0, "a b c " * 700_000),
        (1, "a heron wades"),
        (2, "heron wades b"),
        (3, "c otter"),
        (4, "otter once"),
    ]
    assert_matches_brute_force(spark, rows, [1])


@pytest.mark.parametrize("max_common", [0, 50])
def test_non_broadcast_words_are_counted_like_broadcast_words(spark, max_common):
    rows = [(doc_id, " ".join(words(doc_id, 150))) for doc_id in range(20)] + [
        (20, None),
        (None, "once"),
    ]
    assert_matches_brute_force(spark, rows, range(0, 20, 3), max_common=max_common)


def test_held_out_high_quality_documents_score_closer_to_target_than_low_quality(
    spark, sample_folder
):
    corpus_df, labels_df = (
        queries.read_table(spark, sample_folder, name)
        for name in ("documents", "labels")
    )
    scores_df = cross_entropy_difference(
        corpus_df, labels_df.where("quality = 1 AND doc_id % 3 > 0")
    )
    held_out = scores_df.join(
        labels_df.where("quality = 0 OR doc_id % 3 = 0"), "doc_id"
    ).collect()
    high_quality_scores, low_quality_scores = (
        np.array([row.score for row in held_out if row.quality == quality])
        for quality in (1, 0)
    )
    assert np.mean(high_quality_scores[:, None] < low_quality_scores) > 0.8


@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300))))
def test_varints_round_trip(sequences):
    values = np.array([value for sequence in sequences for value in sequence], np.int64)
    decoded, offsets = varints.unpack(
        varints.pack(
            values, sizes_to_offsets([len(sequence) for sequence in sequences])
        )[1:]
    )
    assert [
        decoded[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == sequences[1:]
