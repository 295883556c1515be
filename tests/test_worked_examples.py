"""Query tests on small datasets with hand-computed expected results. All people and texts are synthetic."""

import pytest

from tests.support import append_rows, assert_rows_equal
from threadpulse.defaults import HOUR
from threadpulse.plans import anomaly, files, follow, graph, topics, traffic
from threadpulse.sources.tables import SCHEMAS

# The same timestamp as an RFC 3339 string and in epoch seconds.
NOON = "2024-03-04T12:00:00Z"
NOON_TS = 1_709_553_600


@pytest.fixture
def tables(tmp_path):
    """Return a table writer. Each table is a string of column names followed by rows; omitted tables are empty."""

    def write_tables(**table_data) -> str:
        for name in SCHEMAS:
            columns, *rows = table_data.get(name, [""])
            append_rows(
                tmp_path,
                name,
                [dict(zip(columns.split(), row, strict=True)) for row in rows],
            )
        return str(tmp_path)

    return write_tables


def test_event_on_tick_boundary_is_assigned_to_next_tick(spark, tables):
    folder = tables(
        post_events=["msg_id post_id created_at", (1, 1, 1010.9), (2, 1, 1010.9)],
        comment_events=["msg_id comment_id created_at", (1, 1, 1910)],
        like_events=[
            "post_id created_at",
            *((1, ts) for ts in (709, 1009.999, 1010, 1309.999, 1310, 1310)),
        ],
    )
    actual_df = traffic.tick_assign(spark, folder)
    expected = [
        ("post", 1310, 2, 1010, 1010, 2),
        ("comment", 2210, 1, 1910, 1910, 1),
        ("like", 710, 1, 709, 709, 1),
        ("like", 1010, 1, 1009, 1009, 2),
        ("like", 1310, 2, 1010, 1309, 4),
        ("like", 1610, 2, 1310, 1310, 6),
    ]
    assert_rows_equal(
        actual_df.select(
            "event_type", "tick_ts", "n_events", "first_ts", "last_ts", "n_so_far"
        ),
        expected,
    )


@pytest.fixture
def three_batches(tables) -> str:
    """Posts for reports at 43,300, 86,500 and 129,700. The last bigram of each text is not counted."""
    return tables(
        post_events=[
            "msg_id post_id person_id created_at content",
            (1, 1, 7, 100, "Red, green; BLUE!"),
            (2, 2, 7, 200, "one two three"),
            (3, 3, 8, 43_299, "alone 123"),
            (4, 1, 9, 50_000, "a later version of the first post"),
            (5, 4, 9, 86_500, "so so so so"),
            (6, 5, 8, 86_501, "north south east"),
        ]
    )


def test_post_batches_count_earliest_versions_and_include_empty_batches(
    spark, three_batches
):
    expected = [
        (43_300, 3, 2, 2, 2, False),
        (86_500, 0, 0, 0, 2, False),
        (129_700, 2, 2, 2, 4, False),
    ]
    assert_rows_equal(anomaly.post_batches(spark, three_batches), expected)


def test_lattice_cells_carry_forward_to_later_reports(spark, three_batches):
    expected = [
        (43_300, 3, 1, 2, 2),
        (86_500, 3, 1, 2, 0),
        (129_700, 3, 1, 3, 1),
        (129_700, 1, 1, 1, 1),
    ]
    assert_rows_equal(anomaly.lattice_counts(spark, three_batches), expected)


@pytest.mark.parametrize(
    ("centers", "expected"),
    [
        (
            [(0, 0), (4 / 64, 0), (1, 1)],
            [(0, 1 / 64, 1 / 64, 1), (1, 3 / 64, 1 / 64, 3)],
        ),
        ([(1, 1), (0, 0), (6 / 64, 0)], [(1, 2.5 / 64, 1 / 64, 4)]),
    ],
    ids=["an empty center", "a tie"],
)
def test_kmeans_step_moves_centers_to_cluster_means(
    spark, three_batches, centers, expected
):
    assert_rows_equal(anomaly.kmeans_step(spark, three_batches, centers), expected)


@pytest.fixture
def community(tables) -> str:
    """A social graph with dangling references to forum 99 and persons 5 and 9."""
    return tables(
        forums=[
            "line_id forum_id title",
            (1, 10, "old"),
            (2, 20, "chess"),
            (3, 30, "quiet"),
            (4, 10, None),
        ],
        forum_members=[
            "forum_id person_id",
            (10, 3),
            (10, 1),
            (10, 1),
            (10, 2),
            (20, 1),
            (20, 3),
            (20, 5),
            (99, 4),
        ],
        persons=["line_id person_id", (1, 1), (2, 2), (3, 3), (4, 4), (5, 1)],
        person_knows=[
            "person_id friend_id",
            (1, 9),
            (1, 2),
            (1, 2),
            (3, 3),
            (3, 9),
            (4, 2),
            (4, 9),
            (5, 9),
        ],
        watchlist=["person_id", (1,)],
    )


def test_forum_rosters_use_latest_title_and_deduplicate_members(spark, community):
    expected = [
        (10, None, (1, 2, 3), 3),
        (20, "chess", (1, 3, 5), 3),
        (30, "quiet", (), 0),
    ]
    assert_rows_equal(graph.forum_rosters(spark, community), expected)


def test_friend_lists_are_directed_and_exist_for_known_people(spark, community):
    assert_rows_equal(
        graph.person_friends(spark, community),
        [(1, (2, 9), 2), (2, (), 0), (3, (3, 9), 2), (4, (2, 9), 2)],
    )


def test_person_forums_keeps_unknown_people_and_drops_unknown_forums(spark, community):
    expected = [(1, (10, 20), 2), (2, (10,), 1), (3, (10, 20), 2), (5, (20,), 1)]
    assert_rows_equal(graph.person_forums(spark, community), expected)


def test_candidates_are_scored_by_shared_forums_and_mutual_friends(spark, community):
    actual_df = follow.candidate_scores(spark, community).select(
        "person_id", "candidate_id", "n_forums", "n_friends"
    )
    assert_rows_equal(actual_df, [(1, 3, 2, 1), (1, 4, 0, 2), (1, 5, 1, 0)])


@pytest.fixture
def interests(tables) -> str:
    """Person 1 likes post 100, which expires and is reactivated by someone else. Later they reply under post 101, like
    the unknown post 404, and like post 102 before it is created. Only other people engage with their own post 103.
    """
    return tables(
        post_events=[
            "msg_id post_id person_id forum_id created_at",
            (1, 100, 5, 10, 0),
            (2, 100, 5, 77, 1),
            (3, 101, 5, 10, 50),
            (4, 102, 5, 20, 7 * HOUR),
            (5, 103, 1, 30, 60),
        ],
        comment_events=[
            "msg_id comment_id person_id reply_to_post_id reply_to_comment_id created_at",
            (1, 500, 6, 101, None, 22_000),
            (2, 501, 1, None, 500, 23_000),
        ],
        like_events=[
            "person_id post_id created_at",
            (1, 100, HOUR),
            (1, 100, HOUR),
            (6, 100, 20_000),
            (1, 404, 24_000),
            (1, 102, 25_000),
            (6, 103, 70),
        ],
        watchlist=["person_id", (1,), (2,)],
    )


def test_post_is_of_interest_while_active_after_first_engagement(spark, interests):
    expected = [(hour * HOUR, 1, 100, HOUR) for hour in (2, 3, 4, 6, 7, 8)]
    expected += [
        (hour * HOUR, 1, *post)
        for hour in (7, 8)
        for post in ((101, 23_000), (404, 24_000), (102, 25_000))
    ]
    assert_rows_equal(follow.posts_of_interest(spark, interests), expected)


def test_interest_forums_only_use_posts_created_before_report_time(spark, interests):
    expected = [(hour * HOUR, 1, 10, 1) for hour in (2, 3, 4, 6)]
    expected += [(7 * HOUR, 1, 10, 2), (8 * HOUR, 1, 10, 2), (8 * HOUR, 1, 20, 1)]
    assert_rows_equal(follow.interest_forums(spark, interests), expected)


def messages(topic: str, *lines: str) -> list:
    """Build messages numbered from 0: the given lines, then malformed payloads, a watermark and another topic's line."""
    payloads = [
        *map(str.encode, lines),
        None,
        b"",
        b"\xff|1",
        b"Watermark|5",
        lines[0].rpartition("|")[0].encode(),
    ]
    rows = [*((topic, payload) for payload in payloads), ("other", payloads[0])]
    return [
        "msg_id shard arrived_at topic payload",
        *((msg_id, 0, NOON_TS, *row) for msg_id, row in enumerate(rows)),
    ]


def test_decode_posts_preserves_free_text_and_tag_order(spark, tables):
    input_messages = messages(
        "posts",
        f'+1|2|{NOON}|a.jpg|10.0.0.255|Lynx|de| "Hi" |[4, 17, 4]|3|4',
        "5|6|2024-03-04T14:00:00.999+02:00||0.0.0.0|||||7|8|spare",
        f"1|2|{NOON}||10.0.0.1||||[]|3|4",
        f"1|2|{NOON}||10.0.0.1||||[4,17]|3|4",
        f"1|2|{NOON}||10.0.0.256|||||3|4",
        f"1|2|{NOON}||10.0.0.1|||a|b||3|4",
    )
    expected = [
        (
            0,
            1,
            2,
            NOON_TS,
            "a.jpg",
            "10.0.0.255",
            "Lynx",
            "de",
            ' "Hi" ',
            (4, 17, 4),
            3,
            4,
        ),
        (1, 5, 6, NOON_TS, None, "0.0.0.0", None, None, None, (), 7, 8),
    ]
    assert_rows_equal(
        topics.decode_posts(spark, tables(topic_messages=input_messages)), expected
    )


def test_decode_comments_nulls_invalid_parent_and_drops_rows_with_invalid_browser(
    spark, tables
):
    input_messages = messages(
        "comments",
        f"1|2|{NOON}|1.2.3.4|Internet Explorer|yes|30|40|5",
        f"6|7|{NOON}|1.2.3.4|Opera||-30|4294967296|8",
        f"1|2|{NOON}|1.2.3.4|opera|yes|30||5",
        f"1|2|{NOON}|1.2.3|Opera|yes|30||5",
    )
    expected = [
        (0, 1, 2, NOON_TS, "1.2.3.4", "Internet Explorer", "yes", 30, 40, 5),
        (1, 6, 7, NOON_TS, "1.2.3.4", "Opera", None, None, None, 8),
    ]
    assert_rows_equal(
        topics.decode_comments(spark, tables(topic_messages=input_messages)), expected
    )


def test_decode_likes_requires_unsigned_ids_and_valid_timestamp_with_zone(
    spark, tables
):
    valid = [f"1|2|{NOON}", f"1|2|{NOON}", "007|4294967295|2024-03-04T06:30:01.5-05:30"]
    invalid = [f"{bad_id}|2|{NOON}" for bad_id in ("-1", " 1", "1.0", "", "4294967296")]
    invalid += [
        f"1|2|{bad_ts}"
        for bad_ts in (
            "2024-02-30T12:00:00Z",
            "2024-03-04 12:00:00Z",
            "2024-03-04T12:00:00",
        )
    ]
    actual_df = topics.decode_likes(
        spark, tables(topic_messages=messages("likes", *valid, *invalid))
    )
    assert_rows_equal(
        actual_df,
        [(0, 1, 2, NOON_TS), (1, 1, 2, NOON_TS), (2, 7, 2**32 - 1, NOON_TS + 1)],
    )


@pytest.fixture
def table_files(tables) -> str:
    """CSV files whose header lines would parse as valid records. Some data lines are deliberately malformed."""
    lines = {
        "persons": [
            f"9|Head|Line|male|1990-01-31|{NOON}|1.1.1.1|Safari",
            f"1|Old|Name|male|1990-01-31|{NOON}|1.1.1.1|Safari",
            f'+01|"A|B"||female|2000-02-29|{NOON}|2.2.2.2|Chrome',
            f"1|Bad|Day|female|2001-02-29|{NOON}|2.2.2.2|Chrome",
            f"2|Bad|Case|Male|1990-01-31|{NOON}|1.1.1.1|Safari",
            f"3|One|More|male|1990-01-31|{NOON}|1.1.1.1|Safari|field",
        ],
        "forums": [
            f"90|head|{NOON}",
            f"10|old|{NOON}",
            f'10|"say ""a|b"""|{NOON}',
            "10|no time|noon",
            f"20||{NOON}",
        ],
        "places": [
            "9|Head|u|city",
            "1|Old|u|city",
            "1| Alba ||country",
            "1|Bad|u|City",
            "2|Few|continent",
        ],
        "members": ["10|8|x", "10|7|x", "010|7|", "20|1|x", "90|1|x", "10|x|x", "10|6"],
        "knows": ["1|8", "1|1", '"1"|7', "2|1", "7|1", "1|6|x"],
    }
    rows = [
        (name, f"tables/{name}.csv", *line)
        for name, dataset_lines in lines.items()
        for line in enumerate(dataset_lines, 1)
    ]
    return tables(
        file_lines=[
            "line_id dataset file_name line_no line",
            *((line_id, *row) for line_id, row in enumerate(rows)),
        ]
    )


def test_decode_persons_keeps_last_valid_record_per_person(spark, table_files):
    actual_df = files.decode_persons(spark, table_files)
    expected = [(1, "A|B", None, "female", "2000-02-29", NOON_TS, "2.2.2.2", "Chrome")]
    assert_rows_equal(
        actual_df.withColumn("birthday", actual_df.birthday.cast("string")), expected
    )


def test_decode_forums_unquotes_titles_and_counts_valid_lines(spark, table_files):
    assert_rows_equal(
        files.decode_forums(spark, table_files),
        [(10, 'say "a|b"', NOON_TS, 2), (20, None, NOON_TS, 1)],
    )


def test_decode_places_preserves_whitespace_and_requires_known_type(spark, table_files):
    assert_rows_equal(
        files.decode_places(spark, table_files), [(1, " Alba ", None, "country")]
    )


def test_decode_edges_only_requires_source_vertex_to_exist(spark, table_files):
    expected = [
        ("members", 10, 7, 2),
        ("members", 20, 1, 1),
        ("knows", 1, 1, 1),
        ("knows", 1, 7, 1),
    ]
    assert_rows_equal(files.decode_edges(spark, table_files), expected)
