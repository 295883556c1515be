"""Test secret scanning. All credentials are synthetic test data, and most are randomly generated."""

import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    add_conflicting_columns,
    words,
)
from threadpulse.llm import randomness
from threadpulse.llm.randomness import ENCODINGS, randomness_p_value, infer_encoding
from threadpulse.llm.secret_scan import compute_cutoff_levels, find_secrets

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def key(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices(ENCODINGS[encoding], k=length))


def reference_secret_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_secret_formats_match_reference_regexes(spark):
    rng = random.Random(7)
    fragments = [
        "Token",
        "API_KEY",
        "apikey",
        "to\u212aen",
        "\u017fecret",
        "passwd",
        "=",
        ": ",
        " = '",
        '":"',
    ]
    fragments += [
        "\t",
        "😀",
        " ",
        "AKIA",
        "A1" * 6,
        "B" * 11,
        "0f" * 16,
        "e" * 31,
        "1234567",
        "secret=",
        "secret=",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=12))) for doc_id in range(600)]
    rows += [(700, f"{prose('long', 40_000)} token = \"{'ab' * 20}\""), *EDGE_CASE_ROWS]
    results = find_secrets(add_conflicting_columns(documents(spark, rows))).collect()
    pattern_spans = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "random"])
        for row in results
    ]
    assert sorted(pattern_spans, key=str) == sorted(
        ((i, reference_secret_spans(text or "")) for i, text in rows), key=str
    )
    assert [span[0] for span in dict(pattern_spans)[700]] == ["assign", "hex"]


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(spark):
    rows = [
        (1, "😀 Passwd: 'a.b.c.d.'"),
        (2, "password = 1234567"),
        (3, f"api_key=AKIA{'B' * 12}"),
    ]
    actual = {
        row.doc_id: [tuple(span) for span in row.spans]
        for row in find_secrets(documents(spark, rows)).collect()
    }
    assert actual == {
        1: [("assign", 2, 19)],
        2: [],
        3: [("assign", 0, 24), ("access", 8, 24)],
    }


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_keys_rarely_fail_randomness_tests(encoding):
    rng = random.Random(encoding)
    for length in (24, 40, 200):
        p_values = np.array(
            [
                randomness_p_value(key(rng, encoding, length), encoding)
                for _ in range(600)
            ]
        )
        assert np.mean(p_values < 0.05) < 0.09 and np.mean(p_values < 0.001) < 0.015


def test_detects_non_random_patterns_and_infers_encodings():
    sequential_values = list(range(16)) * 4
    assert randomness.serial_test(sequential_values) < 1e-4
    assert (
        randomness.runs_test(
            [value // 2 + value % 2 * 8 for value in sequential_values], 16
        )
        < 1e-4
    )
    assert randomness_p_value("00a0000a0a00a00000aa000a0000a000", "hex") < 1e-9
    assert [
        infer_encoding(value)
        for value in ("123", "12ab", "AB27Z", "word", "aB+1", "a-B", "a-/")
    ] == [*("decimal", "hex", "base32", "base62", "base64", "base64url", None)]


def test_cutoffs_match_benjamini_hochberg_on_individual_p_values():
    rng = np.random.default_rng(8)
    histogram, expected = [], {}
    for band, n_structured in ((5, 900), (6, 10)):
        levels = np.append(
            -10 * np.log10(rng.random(100)), rng.integers(10, 80, n_structured)
        ).astype(int)
        histogram += [
            (band, *level_count)
            for level_count in zip(*np.unique(levels, return_counts=True))
        ]
        ranked = np.sort(levels)[::-1]
        expected[band] = ranked[
            10 ** (-ranked / 10) <= 0.05 * np.arange(1, len(ranked) + 1) / len(ranked)
        ].min()
    cutoffs = compute_cutoff_levels(histogram, 0.05)
    assert (cutoffs[5], cutoffs[6]) == (expected[5], expected[6]) and cutoffs[
        5
    ] < cutoffs[6]


def test_detects_standalone_keys_and_ignores_identifiers(spark):
    rng = random.Random(9)
    keys = [
        key(
            rng,
            rng.choice(["base32", "base62", "base64", "upper_hex"]),
            rng.randint(24, 60),
        )
        for _ in range(400)
    ]
    templates = ["see {} here", "https://host.example/api/v1/items/{}?x", "é😀 {}."]
    rows = [
        (doc_id, rng.choice(templates).format(value))
        for doc_id, value in enumerate(keys)
    ]
    for doc_id in range(400, 800):
        ascii_words = [word for word in words(doc_id, 30) if word.isascii()][:5]
        rows.append(
            (
                doc_id,
                rng.choice(
                    [
                        "".join(ascii_words),
                        "_".join(ascii_words).upper(),
                        "".join(map(str.title, ascii_words)),
                    ]
                ),
            )
        )
    spans = {
        row.doc_id: row.spans for row in find_secrets(documents(spark, rows)).collect()
    }
    fully_matched = [
        any(keys[n] in text[span.start : span.end] for span in spans[n])
        for n, text in rows[:400]
    ]
    assert (
        np.mean(fully_matched) > 0.85
        and np.mean([bool(spans[doc_id]) for doc_id in range(400)]) > 0.92
    )
    assert np.mean([bool(spans[doc_id]) for doc_id in range(400, 800)]) < 0.02


def test_detects_short_keys_that_can_encode_80_bits(spark):
    # The keys and words are synthetic test data.
    rng = random.Random(10)
    keys = [
        key(rng, encoding, length)
        for length in range(14, 20)
        for encoding in ("base62", "base64") * 50
    ]
    low_entropy_keys = [
        key(rng, *key_spec)
        for key_spec in (("base64", 13), ("hex", 19), ("decimal", 19)) * 20
    ]
    joined_words = (
        "".join(filter(str.isascii, words(seed, 30))) for seed in range(600)
    )
    non_secrets = [
        rng.choice([str.lower, str.title])(word[: rng.randint(14, 19)])
        for word in joined_words
    ]
    values = [*keys, *low_entropy_keys, *non_secrets]
    results = find_secrets(
        documents(spark, [(n, f"see {value} here") for n, value in enumerate(values)])
    ).collect()
    spans = {values[row.doc_id]: [tuple(span) for span in row.spans] for row in results}
    for length in range(14, 20):
        assert (
            np.mean(
                [
                    spans[value] == [("random", 4, 4 + length)]
                    for value in keys
                    if len(value) == length
                ]
            )
            > 0.85
        )
    assert not any(spans[value] for value in low_entropy_keys)
    assert np.mean([bool(spans[value]) for value in non_secrets]) < 0.02
