"""Tests for field parsers, text metrics and time grids. The malformed fields and sample texts are synthetic."""

import csv
import random
from datetime import date

import pytest
import regex
from pyspark.sql.functions import col, unix_seconds

from threadpulse.functions import fields
from threadpulse.functions.text import words
from threadpulse.functions.time import ReportCalendar, TimeGrid, Schedule, utc_day
from threadpulse.operators.richness import with_cells
from threadpulse.storage.scratch import create_literal_df


def apply(spark, column_fn, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def check(spark, parser, accepted, rejected):
    expected = {**accepted, **dict.fromkeys([*rejected, None])}
    assert apply(spark, parser, expected) == expected


def test_parses_identifiers(spark):
    accepted = {"0": 0, "+7": 7, "007": 7, "0" * 40 + "1": 1, "4294967295": 4294967295}
    check(
        spark,
        fields.identifier,
        accepted,
        ["", "+", "-0", " 7", "7\n", "7.0", "1e3", "٣", "4294967296", "9" * 30],
    )


def test_parses_identifier_lists(spark):
    accepted = {
        "": [],
        "[4, 17, 4]": [4, 17, 4],
        "\t[4] ": [4],
        "4, 17": [4, 17],
        "[[4], [+5]]": [4, 5],
    }
    check(
        spark,
        fields.identifier_list,
        accepted,
        ["[]", " ", "[4,17]", "[ 4]", "[4, ]", "[4, -2]", "[4294967296]"],
    )


def test_parses_timestamps(spark):
    accepted = {
        "1970-01-01T00:00:00Z": 0,
        "1969-12-31T23:59:59.999Z": -1,
        "2024-02-29T12:00:00.123456789012Z": 1709208000,
        "2024-02-29T17:45:00+05:45": 1709208000,
        "2024-02-28T12:01:00.9-23:59": 1709208000,
        "9999-12-31T23:59:59Z": 253402300799,
    }
    rejected = [
        *(
            "2023-02-29T12:00:00Z",
            "2024-13-01T12:00:00Z",
            "2024-02-29T24:00:00Z",
            "2024-02-29T12:00:60Z",
        ),
        *(
            "2024-02-29T12:00:00",
            "2024-02-29 12:00:00Z",
            "2024-02-29T12:00:00.Z",
            "2024-02-29T12:00:00+0200",
        ),
        *("2024-02-29T12:00:00Z\n", "2024-02-29", "1709208000", ""),
    ]
    check(spark, lambda text: unix_seconds(fields.instant(text)), accepted, rejected)


def test_parses_dates_ip_addresses_and_enums(spark):
    check(
        spark,
        fields.calendar_date,
        {"2000-02-29": date(2000, 2, 29)},
        ["1900-02-29", "2000-2-9", "2000", ""],
    )
    addresses = ["0.0.0.0", "255.255.255.255", "10.010.0.1"]
    check(
        spark,
        fields.ipv4_address,
        dict(zip(addresses, addresses)),
        ["1.2.3", "1.2.3.256", "1.2.3.4 ", "::1"],
    )
    check(
        spark,
        fields.one_of(fields.BROWSERS),
        {"Opera": "Opera"},
        ["opera", "Opera ", "InternetExplorer", ""],
    )


def test_split_quoted_matches_csv_module(spark):
    rng = random.Random(1)
    lines = {
        "".join(rng.choices('ab |""', k=rng.randrange(1, 12))) for _ in range(1500)
    }
    lines.add('1|"' + 'a""|' * 20_000 + '"|2')
    for line, actual in apply(spark, fields.split_quoted, lines).items():
        # An unterminated quote makes csv.reader consume the next line as part of the same record.
        records = list(csv.reader([line, "next"], delimiter="|"))
        assert actual == (records[0] if len(records) == 2 else None), line


def reference_tokenize(text):
    without_punctuation = regex.sub(r"[?!.,;:]", " ", text)
    cleaned = regex.sub(r"[^\p{Alphabetic}\p{White_Space}]", "", without_punctuation)
    return [word.lower() for word in regex.split(r"\p{White_Space}", cleaned) if word]


def test_tokenizer_handles_unicode(spark):
    texts = [
        "Don't stop-me 4 now!now",
        " a\u00a0b\u3000c\td\x85e\u2028f\x1fg\u200bh ",
        "e\u0301 \U0001f642 किताब Ⅷ",
        "ΟΔΟΣ.Α ΟΔΟΣ'Α İI ẞ \U00010400",
        "...",
    ]
    assert apply(spark, words, texts) == {
        text: reference_tokenize(text) for text in texts
    }


@pytest.mark.parametrize("skip_last", [True, False])
def test_cells_match_distinct_token_and_bigram_counts_over_full_text(spark, skip_last):
    rng = random.Random(2)
    vocabulary = [a + b for a in "abcdefghij" for b in "klmnopqrst"]
    texts = [" ".join(vocabulary[:n]) for n in (0, 1, 2, 3, 63, 64, 65, 66, 67)]
    texts += [
        " ".join(rng.choices(vocabulary[: rng.randrange(1, 90)], k=rng.randrange(200)))
        for _ in range(200)
    ]
    texts.append("same " * 50_000 + "and then at last something new")

    def compute_cell(text):
        tokens = reference_tokenize(text)
        bigrams = list(zip(tokens, tokens[1:]))[: -1 if skip_last else None]
        return (
            (min(len(set(tokens)), 64), min(len(set(bigrams)), 64))
            if len(tokens) >= 2
            else (None, None)
        )

    actual_df = with_cells(
        create_literal_df(spark, enumerate(texts), "n int, content string"),
        skip_last_pair=skip_last,
    )
    assert {row.n: (row.x64, row.y64) for row in actual_df.collect()} == dict(
        enumerate(map(compute_cell, texts))
    )


@pytest.mark.parametrize("method", ["at_or_before", "before", "after", "at_or_after"])
def test_time_grid_gives_same_result_for_scalars_and_columns(spark, method):
    align_to_grid = getattr(TimeGrid(7, 5), method)
    assert apply(spark, align_to_grid, range(-12, 13), "bigint") == {
        ts: align_to_grid(ts) for ts in range(-12, 13)
    }


def test_event_on_tick_boundary_is_assigned_to_next_tick():
    assert [TimeGrid(0, 3).after(ts) for ts in (-1, 0, 1, 2, 3)] == [0, 3, 3, 3, 6]


def test_days_are_utc(spark):
    assert apply(spark, utc_day, [-1, 86399], "bigint") == {
        -1: date(1969, 12, 31),
        86399: date(1970, 1, 1),
    }


def test_schedule_ends_at_first_report_after_latest_event():
    assert ReportCalendar(origin=100, latest=7300).follow_reports() == Schedule(
        3700, 10900, 3600
    )
    assert list(ReportCalendar(origin=100, latest=100).counts_reports().times()) == [
        2200
    ]
    assert list(
        ReportCalendar(origin=100, latest=100)
        .engaged_reports(first_interaction=-201)
        .times()
    ) == [3400]
    assert list(
        ReportCalendar(origin=100, latest=99_999, since=3700, until=10900)
        .follow_reports()
        .times()
    ) == [7300, 10900]
    assert not ReportCalendar(origin=None, latest=7300).counts_reports().times()
