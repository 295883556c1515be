"""Helpers for building small test corpora. All text is synthetic."""

import random

from threadpulse.storage.scratch import create_literal_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = "ka lo mi ra te su no vi de pa an or el ün ás".split()

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    *"row key text_hash keep digest node _route _word _bits words seed host label n_dropped length".split(),
    *"site n good serial rank turn copies ink a.b".split(),
]


def words(seed, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed, count: int = 120) -> str:
    """Generate ``count`` words of text, with twelve words per sentence and three sentences per line."""
    tokens = words(seed, count)
    sentences = [
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\u00a0\u2003 "),
    (None, prose("no id")),
    (None, prose("no id either")),
    (None, None),
    (9004, prose("repeated row")),
    (9004, prose("repeated row")),
    (9005, prose("first text of an id")),
    (9005, prose("second text of an id")),
    (
        -(2**63),
        "İS ΟΔΟΣ e\u0301 \u0301x ǅ 漢字 👩‍👩‍👧 \x00 \x1c\x85 it's  <|endoftext|>a <|startoftext|>\r\n \n\nb ",
    ),
    (2**63 - 1, prose("very long", 60_000)),
    (9006, "x" * 30_000),
]


def documents(spark, rows, partitions: int = 3):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    padded_rows = [
        (*(*row, None, None)[:4], len(row[1]) if row[1] else None) for row in rows
    ]
    return create_literal_df(spark, padded_rows, SCHEMA).repartition(partitions)


def add_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'own {name}' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def assert_columns_preserved(result_df, input_df) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert all(
        row[name] == f"own {name}"
        for row in result_df.collect()
        for name in CONFLICTING_COLUMNS
    )
