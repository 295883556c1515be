"""Secret detection using regular expressions for known formats and randomness tests for unknown ones.

Every long token in a key-like alphabet is tested for randomness. Significantly non-random tokens are discarded and
the rest are reported. With millions of tokens, some real keys would fail a test by chance, so the Benjamini-Hochberg
procedure controls the false discovery rate among discarded tokens across the corpus. Statistical power increases
with length, so each length band has its own threshold.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, inline, lit, sort_array, struct, transform

from threadpulse.llm.batches import Columns, map_texts
from threadpulse.llm.documents import select_keyed_texts
from threadpulse.llm.randomness import ENCODINGS, randomness_p_value, infer_encoding
from threadpulse.storage.scratch import materialize

# Known secret formats as (pattern, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
SECRET_KINDS = (*PATTERNS, "random")

# Only test tokens that can encode MIN_TOKEN_BITS, which takes MIN_TOKEN_LENGTH characters in the largest alphabet.
MIN_TOKEN_BITS = 80
MIN_TOKEN_LENGTH = math.ceil(
    MIN_TOKEN_BITS / math.log2(max(map(len, ENCODINGS.values())))
)

# P-values are rounded up to 10 ** (-level / LEVELS_PER_DECADE), so that their histogram has a fixed size.
LEVELS_PER_DECADE, MAX_LEVEL = 10, 300

# Band b covers lengths in [2 ** (b - 1), 2 ** b). Tokens of up to WORD_LENGTH characters go in band 0; otherwise the
# many ordinary words among them would skew the threshold for longer keys.
BANDS, WORD_LENGTH = 32, 19

_TOKEN = re.compile(f"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}")
_TOKEN_PART = re.compile(f"[A-Za-z0-9]{{{MIN_TOKEN_LENGTH},}}")
_PREFILTER_PATTERN = "|".join(
    f"(?:{pattern})"
    for pattern in [_TOKEN.pattern, *(regex for regex, _ in PATTERNS.values())]
)
_SCHEMA = (
    "doc_id bigint, known array<struct<start: int, kind: int, end: int>>, "
    "tested array<struct<start: int, end: int, band: int, level: int>>"
)


def _find_pattern_spans(text: str) -> Iterator[tuple[int, int, int]]:
    for kind, (pattern, min_length) in enumerate(PATTERNS.values()):
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.lastindex]) >= min_length:
                yield match.start(), kind, match.end()


def _score_token(match: re.Match) -> tuple[int, int, int, int] | None:
    value = match.group()
    encoding = infer_encoding(value)
    if (
        encoding is None
        or len(value) * math.log2(len(ENCODINGS[encoding])) < MIN_TOKEN_BITS
    ):
        return None
    level = int(
        -LEVELS_PER_DECADE
        * math.log10(max(randomness_p_value(value, encoding), 1e-300))
    )
    band = len(value).bit_length() if len(value) > WORD_LENGTH else 0
    return *match.span(), band, min(level, MAX_LEVEL)


def _score_candidate_spans(
    text: str, pattern_spans: list[tuple[int, int, int]]
) -> Iterator[tuple[int, int, int, int]]:
    """Score tokens not fully covered by ``pattern_spans``. A key may be embedded in a path or prefixed name, so fall
    back to a token's alphanumeric parts if it cannot be scored or fails the randomness tests at the 1% level.
    """
    covered = bytearray(len(text))
    for start, _, end in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    for token in _TOKEN.finditer(text):
        candidates = [full_span] if (full_span := _score_token(token)) else []
        if not token.group().isalnum() and (
            not full_span or full_span[-1] >= 2 * LEVELS_PER_DECADE
        ):
            candidates = [
                *filter(
                    None, map(_score_token, _TOKEN_PART.finditer(text, *token.span()))
                )
            ] or candidates
        yield from (
            candidate
            for candidate in candidates
            if covered.find(0, *candidate[:2]) >= 0
        )


def _scan_batch(batch: pa.RecordBatch) -> Columns:
    """Prefilter the batch in one vectorized regex pass, then scan only the matching texts."""
    pattern_spans = [[]] * len(batch)
    candidate_spans = [[]] * len(batch)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(batch["text"], _PREFILTER_PATTERN)
    ).to_pylist():
        text = batch["text"][row].as_py()
        pattern_spans[row] = list(_find_pattern_spans(text))
        candidate_spans[row] = list(_score_candidate_spans(text, pattern_spans[row]))
    return {
        "doc_id": batch["doc_id"],
        "known": pattern_spans,
        "tested": candidate_spans,
    }


def compute_cutoff_levels(
    histogram: Iterable[tuple[int, int, int]], false_discovery_rate: float
) -> list[int]:
    """Return each band's minimum level for discarding tokens (Benjamini-Hochberg), given (band, level, count) rows."""
    counts_by_band = defaultdict(dict)
    for band, level, count in histogram:
        counts_by_band[band][level] = count
    cutoffs = [MAX_LEVEL + 1] * BANDS
    for band, counts in counts_by_band.items():
        total, rank = sum(counts.values()), 0
        for level in sorted(counts, reverse=True):
            rank += counts[level]
            if (
                10 ** (-level / LEVELS_PER_DECADE)
                <= false_discovery_rate * rank / total
            ):
                cutoffs[band] = level
    return cutoffs


def find_secrets(documents: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` (``kind``, ``start``, ``end``) for every input row.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then in ``SECRET_KINDS`` order. Matches
    of the same pattern do not overlap, but matches of different patterns may. The expected fraction of discarded
    tokens that are truly random is approximately bounded by ``false_discovery_rate``. Known-pattern spans are never
    discarded and cover the full match, so an assignment's span runs from its keyword to the end of its value.

    Null and empty texts have no spans. Rows with null or duplicate ids are scanned independently.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    scanned = materialize(
        map_texts(
            select_keyed_texts(documents).select("doc_id", "text"), _scan_batch, _SCHEMA
        )
    )
    histogram = (
        scanned.select(inline("tested")).groupBy("band", "level").count().collect()
    )
    cutoffs = lit(compute_cutoff_levels(histogram, false_discovery_rate))
    random_spans = transform(
        F.filter("tested", lambda span: span.level < cutoffs[span.band]),
        lambda span: struct(
            span.start.alias("start"),
            lit(len(PATTERNS)).alias("kind"),
            span.end.alias("end"),
        ),
    )
    spans = transform(
        sort_array(concat("known", random_spans)),
        lambda span: struct(
            lit(list(SECRET_KINDS))[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return scanned.select("doc_id", spans.alias("spans"))
