"""Test token counting and sequence packing against the tokenizers library and a brute-force reference packer."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns
from tests.support import assert_rows_equal
from threadpulse.llm import packing, queries, tokenizing
from threadpulse.llm.token_counts import count_tokens
from threadpulse.llm.tokenizing import (
    ChunkTokenizer,
    broadcast_tokenizer,
    tokenizer_path,
)

FRAGMENTS = [
    *" \n\t\r'.,<|>!_aZsé9Σİ\u0301\u0338\u00a0\u2028\u3000\x1c\x85",
    "  ",
    "'re",
    "<|endoftext|>",
    "word",
    "=",
]


def reference_token_ids(tokenizer_name: str, texts) -> list[list[int]]:
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def tokenizer(request):
    return ChunkTokenizer(
        Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=1), max_size=30).map(
            "".join
        ),
        max_size=8,
    )
)
def test_chunked_tokenization_matches_full_text_tokenization(tokenizer, texts):
    ids, offsets = tokenizer.ids(pa.array(["skipped", *texts])[1:])
    unique_pre_tokens, codes, starts = tokenizer.pre_tokens(
        pa.array(texts, pa.string())
    )
    for i, text in enumerate(texts):
        expected = tokenizer.library.encode(text, add_special_tokens=False).ids
        assert ids[offsets[i] : offsets[i + 1]].tolist() == expected
        pre_tokens = unique_pre_tokens.take(
            codes[starts[i] : starts[i + 1]]
        ).to_pylist()
        assert sum(map(tokenizer.count_pieces, pre_tokens)) == len(expected)


def test_full_chunk_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 500)
    for text in map(prose, [1, 2, 1, 3, 2]):
        expected = tokenizer.library.encode(text, add_special_tokens=False).ids
        assert tokenizer.ids(pa.array([text]))[0].tolist() == expected


def test_rejects_tokenizer_that_merges_across_word_boundaries(spark, tmp_path):
    unsupported_tokenizer = Tokenizer.from_file(
        tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    unsupported_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    unsupported_tokenizer.save(str(tmp_path / "joining.json"))
    with pytest.raises(ValueError, match="independently"):
        broadcast_tokenizer(spark, str(tmp_path / "joining.json"))


@pytest.mark.parametrize("max_common", [0, 50, 500_000])
def test_token_counts_match_reference_regardless_of_broadcast_size(spark, max_common):
    rows = [*((doc_id, prose(doc_id)) for doc_id in range(20)), *EDGE_CASE_ROWS]
    ids = reference_token_ids(queries.COUNTING_TOKENIZER, (text for _, text in rows))
    expected = [
        (doc_id, len((text or "").encode()), len(token_ids))
        for (doc_id, text), token_ids in zip(rows, ids)
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    assert_rows_equal(
        count_tokens(docs_df, tokenizer_path(queries.COUNTING_TOKENIZER), max_common),
        expected,
    )


def test_corpus_without_tokens_returns_zero_token_counts(spark):
    docs_df = documents(spark, [(1, None), (1, None), (2, ""), (None, " \n")])
    expected = [(1, 0, 0), (1, 0, 0), (2, 0, 0), (None, 2, 0)]
    assert_rows_equal(
        count_tokens(docs_df, tokenizer_path(queries.COUNTING_TOKENIZER)), expected
    )


def reference_best_two_fit(lengths, capacity: int) -> list[list[int]]:
    """Fill each bin greedily, then try every remaining pair as a replacement for its shortest piece."""
    remaining = sorted(lengths, reverse=True)
    sequences = []
    while remaining:
        current_bin = []
        for length in sorted(remaining, reverse=True):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        while len(current_bin) > 1:
            shortest = min(current_bin)
            free_space = capacity - sum(current_bin) + shortest
            pairs = [
                pair
                for pair in combinations(remaining, 2)
                if shortest < sum(pair) <= free_space
            ]
            if not pairs:
                break
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                remaining.remove(length)
            current_bin.remove(shortest)
            remaining.append(shortest)
        sequences.append(sorted(current_bin))
    return sequences


def get_planned_bins(lengths, capacity: int) -> list[list[int]]:
    plan = packing.plan_sequences(Counter(lengths), capacity)
    return [
        sorted(layout.elements()) for layout, repeats in plan for _ in range(repeats)
    ]


@pytest.mark.parametrize("seed", range(30))
def test_packing_plan_matches_reference_best_two_fit(seed):
    rng = random.Random(seed)
    lengths = [
        rng.randint(rng.choice([1, 12]), rng.choice([30, 64]))
        for _ in range(rng.randint(1, 90))
    ]
    assert get_planned_bins(lengths, 64) == reference_best_two_fit(lengths, 64)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert get_planned_bins([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


def test_packing_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**9) for length in range(1, 2049)}
    plan = list(packing.plan_sequences(histogram, 2048))
    packed_counts = Counter()
    for layout, repeats in plan:
        packed_counts.update(
            {length: count * repeats for length, count in layout.items()}
        )
    assert packed_counts == histogram and len(plan) < 3 * 2048


def test_packed_sequences_contain_each_document_once_without_gaps(spark):
    rows = [
        *((doc_id, prose(doc_id, 3 + 7 * doc_id)) for doc_id in range(40)),
        (50, " a" * 127),
        *EDGE_CASE_ROWS,
    ]
    expected, tokens_by_checksum = [], {}
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(queries.PACKING_TOKENIZER, (text for _, text in rows))
    ):
        boundaries = [0, *range(len(ids) % 128 + 1, len(ids) + 2, 128)]
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            piece_tokens = [*ids[start:stop], 0][: stop - start]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append((doc_id, piece, start, len(piece_tokens), checksum))
            tokens_by_checksum[checksum] = piece_tokens
    docs_df = add_conflicting_columns(documents(spark, rows))
    packed_df = packing.pack_pieces(
        packing.token_pieces(docs_df, tokenizer_path(queries.PACKING_TOKENIZER), 128),
        128,
    )
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    sequences = defaultdict(list)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += tokens_by_checksum[row.ids_crc32]
    assert sorted(sequences) == list(
        range(len(get_planned_bins([row[3] for row in expected], 128)))
    )
    assert max(map(len, sequences.values())) == 128
    assert (
        dict(
            packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
        )
        == sequences
    )


def test_packing_does_not_depend_on_partitions(spark):
    rows = [(doc_id, prose(doc_id, 20 + doc_id % 7 * 90)) for doc_id in range(60)]
    assert_rows_equal(
        queries.pack_documents(documents(spark, rows, 1)),
        queries.pack_documents(documents(spark, rows, 7)),
    )
