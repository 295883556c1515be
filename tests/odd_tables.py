"""Generate small edge-case tables. All people, texts and malformed lines are synthetic.

Timestamps cluster around tick and window boundaries. The data includes duplicate IDs, dangling references and
cycles. Rows may be delivered twice, exactly at the delay bound, or long after it, and the earliest post arrives late.
"""

import random
from datetime import date, timedelta, timezone

from tests.support import append_rows, epoch_to_datetime

T0 = 1_700_000_123
DAYS = 3
PERSON_IDS = [*range(1, 40), 129, 986, 2**32 - 1]
FORUM_IDS = list(range(1, 13))
POPULAR_POST_IDS = list(range(1, 70))
WORDS = [
    a + b
    for a in ("ba", "ké", "жу", "ら", "Mo", "ßi", "ña", "zu", "Ło", "ve")
    for b in "abcdefghijkl"
]
WORD_SEPARATORS = [
    " ",
    " ",
    " ",
    ", ",
    "\t",
    "\u00a0",
    "\u3000",
    "! ",
    " 42 ",
    "-",
    " \U0001f642 ",
]

BAD_FIELDS = [
    *("", " ", "x", "-5", "+7", "007", " 7", "7.0", "4294967296", "9" * 25, "٣"),
    *(
        "2023-02-30T08:00:00Z",
        "2023-11-15T24:00:00Z",
        "2023-11-15 08:00:00Z",
        "2023-11-15T08:00:00",
        "2023-11-15",
    ),
    *(
        "10.0.0.256",
        "10.0.0",
        "::1",
        "chrome",
        "Male",
        "[]",
        "[1,2]",
        " [4, 17] ",
        "[4, x]",
        "a|b",
        "7\r",
    ),
    *('"', '"open', '"a|b"', '"say ""hi"""', 'in"side', '"closed"after', '""'),
]


def _random_created_at(rng: random.Random) -> float:
    """Return a random event time, usually at or near a report boundary."""
    step = rng.choice([300, 1800, 3600, 43200])
    boundary_ts = (
        T0 + step * rng.randrange(DAYS * 86400 // step + 1) + rng.choice([0, 300])
    )
    return max(boundary_ts + rng.choice([-1, -0.001, 0, 0, 0.5, 1, 150, 299]), T0)


def _simulate_delivery(
    rng: random.Random, rows: list[dict], numbered: bool = True
) -> list[dict]:
    rows = rows + [dict(row) for row in rng.sample(rows, len(rows) // 12)]
    rng.shuffle(rows)
    for msg_id, row in enumerate(rows):
        delay = rng.choices(
            [0, 1, 150, 299, 300, 300.001, 4000, 100_000], [4, 6, 6, 4, 4, 1, 1, 1]
        )[0]
        row.setdefault("arrived_at", row["created_at"] + delay)
        if numbered:
            row["msg_id"] = msg_id
    return rows


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.03:
        return rng.choice([None, "", "one", "12 34", "two words"])
    vocabulary = rng.sample(
        WORDS, rng.choice([3, 6, 9]) if rng.random() < 0.03 else len(WORDS)
    )
    n_words = (
        rng.randrange(2, 160)
        if len(vocabulary) < 10
        else 2 + int(rng.expovariate(1 / 20))
    )
    return "".join(
        rng.choice(vocabulary) + rng.choice(WORD_SEPARATORS) for _ in range(n_words)
    )


def _generate_posts(rng: random.Random) -> list[dict]:
    def make_post(post_id: int, created_at: float) -> dict:
        return {
            "post_id": post_id,
            "person_id": rng.choice([*PERSON_IDS, 404]),
            "created_at": created_at,
            "image_file": rng.choice([None, "a.jpg"]),
            "location_ip": "10.0.0.1",
            "browser_used": rng.choice([None, "anything"]),
            "lang": "xx",
            "content": _random_text(rng),
            "tags": rng.choices(range(9), k=rng.randrange(5)),
            "forum_id": rng.choice([*FORUM_IDS, 404]),
            "place_id": rng.randrange(6),
        }

    rows = [
        make_post(post_id, rng.choice([T0 + 0.25, T0 + 299, _random_created_at(rng)]))
        for post_id in POPULAR_POST_IDS * 2
    ]
    rows += [
        make_post(post_id, min(_random_created_at(rng), _random_created_at(rng)))
        for post_id in range(100, 3300)
    ]
    earliest_posts = [
        {**make_post(98, T0), "arrived_at": T0 + 300},
        {**make_post(99, T0 - 77), "arrived_at": T0 + 250_000},
    ]
    return _simulate_delivery(rng, rows + earliest_posts)


def _generate_comments(rng: random.Random) -> list[dict]:
    rows = []

    def add_comment(
        comment_id: int, created_at: float, post_id: int | None, parent_id: int | None
    ) -> None:
        rows.append(
            {
                "comment_id": comment_id,
                "person_id": rng.choice([*PERSON_IDS, 404]),
                "created_at": created_at,
                "location_ip": "10.0.0.2",
                "browser_used": "Opera",
                "content": rng.choice([None, "hm"]),
                "reply_to_post_id": post_id,
                "reply_to_comment_id": parent_id,
                "place_id": rng.randrange(6),
            }
        )

    ids = rng.sample(range(1, 900), 500)
    for comment_id in ids + ids[:60]:
        if len(rows) < 20 or rng.random() < 0.35:
            add_comment(
                comment_id,
                _random_created_at(rng),
                rng.choice([*POPULAR_POST_IDS, 7777, None]),
                rng.choice([None] * 9 + [ids[0]]),
            )
        else:
            parent = rng.choice(rows)
            reply_delay = rng.choice(
                [-400, -2, -0.4, 0, 1, 1, 250, 300, 5000, 42900, 43200]
            )
            add_comment(
                comment_id,
                parent["created_at"] + reply_delay,
                None,
                rng.choice([parent["comment_id"]] * 30 + [7777]),
            )
    add_comment(2000, T0 + 400, 98, None)
    for depth in range(1, 90):
        add_comment(2000 - depth, T0 + 400 + 2500 * depth, None, 2001 - depth)
    for comment_id, parent in [
        (3000, 3000),
        (3011, 3012),
        (3012, 3013),
        (3013, 3011),
        (3010, 3013),
        (3009, 3010),
    ]:
        add_comment(comment_id, T0 + 9000, None, parent)
    return _simulate_delivery(rng, rows)


def _generate_likes(rng: random.Random, end: float) -> list[dict]:
    post_ids = [*POPULAR_POST_IDS, *range(100, 160), 7777, *[1] * 60]
    timestamps = [
        T0 - 5000,
        *(_random_created_at(rng) for _ in range(700)),
        *(end - 600 * n for n in range(30)),
    ]
    rows = [
        {
            "person_id": rng.choice([*PERSON_IDS, 404]),
            "post_id": rng.choice(post_ids),
            "created_at": ts,
        }
        for ts in timestamps
    ]
    return _simulate_delivery(rng, rows, numbered=False)


def _generate_graph(rng: random.Random) -> dict[str, list[dict]]:
    persons = [
        {
            "line_id": line_id,
            "person_id": person_id,
            "first_name": rng.choice([None, "Ada", " Bo "]),
            "last_name": rng.choice([None, "Ñu"]),
            "gender": rng.choice(["male", "female"]),
            "birthday": date(1950 + line_id, 2, 28),
            "created_at": T0 - line_id * 1000.5,
            "location_ip": "10.0.0.3",
            "browser_used": "Internet Explorer",
        }
        for line_id, person_id in enumerate(
            PERSON_IDS[1:] + rng.sample(PERSON_IDS[1:], 12)
        )
    ]
    forums = [
        {
            "line_id": line_id,
            "forum_id": forum_id,
            "title": rng.choice([None, "T", 'a | "b"']),
            "created_at": T0,
        }
        for line_id, forum_id in enumerate([*FORUM_IDS, 13, *FORUM_IDS[:5]])
    ]
    person_ids = [*PERSON_IDS, 404]
    members = [
        {
            "forum_id": rng.choice([*FORUM_IDS, 1, 1, 404]),
            "person_id": rng.choice(person_ids[2:]),
        }
        for _ in range(130)
    ]
    friendships = [
        {
            "person_id": rng.choice(person_ids[:-2]),
            "friend_id": rng.choice([*person_ids, *[5] * 9]),
        }
        for _ in range(170)
    ]
    places = [
        {
            "place_id": n,
            "place_name": [None, "Same"][n % 2],
            "url": None,
            "place_type": "city",
        }
        for n in range(5)
    ]
    return {
        "persons": persons,
        "forums": forums,
        "forum_members": members,
        "person_knows": friendships,
        "places": places,
    }


def _generate_line(rng: random.Random, row: dict, quoted: bool) -> str:
    """Serialize a record as a pipe-delimited line, corrupting it with probability 1/8."""

    def format_field(name: str, value) -> str:
        if name == "created_at":
            tz = timezone(timedelta(minutes=rng.choice([0, 0, 120, -480, 345])))
            text = (
                epoch_to_datetime(value)
                .astimezone(tz)
                .isoformat(timespec=rng.choice(["seconds", "milliseconds"]))
            )
            return text.replace("+00:00", "Z")
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if quoted and ("|" in text or rng.random() < 0.1)
            else text
        )

    fields = [
        format_field(name, value)
        for name, value in row.items()
        if name not in ("msg_id", "line_id", "arrived_at")
    ]
    corruption_draw = rng.random()
    if corruption_draw < 0.09:
        fields[rng.randrange(len(fields))] = rng.choice(BAD_FIELDS)
    elif corruption_draw < 0.125:
        fields = rng.choice([fields[:-1], [*fields, "extra"], [], list(row)])
    return "|".join(fields)


def _generate_file_lines(
    rng: random.Random, datasets: dict[str, list[dict]]
) -> list[dict]:
    lines = []
    for dataset, rows in datasets.items():
        subdir = "streams" if dataset in ("posts", "comments", "likes") else "tables"
        rows = sorted(rows, key=lambda row: row.get("arrived_at", 0))
        for part, part_rows in enumerate(
            [rows[: len(rows) // 3], rows[len(rows) // 3 :]]
        ):
            # Use a valid record as the header, so it can only be identified by its position.
            raw_lines = [
                _generate_line(rng, row, subdir == "tables")
                for row in [rows[0], *part_rows]
            ]
            file_name = f"{subdir}/{dataset}-{part}.csv"
            lines += [
                {"dataset": dataset, "file_name": file_name, "line_no": n, "line": text}
                for n, text in enumerate(raw_lines, 1)
            ]
    return [{"line_id": 211 * index - 9000, **line} for index, line in enumerate(lines)]


def _generate_messages(rng: random.Random, topics: dict[str, list[dict]]) -> list[dict]:
    malformed_payloads = [
        None,
        b"",
        b"\xff\xfe",
        *(
            b"Watermark" + suffix
            for suffix in (b"", b"|", b"|-5", b"|" + b"1" * 19, b"|7|x")
        ),
    ]
    messages = []
    for topic, rows in topics.items():
        for row in rows:
            payloads = [_generate_line(rng, row, quoted=False).encode()]
            if rng.random() < 0.3:
                payloads.append(
                    f"Watermark|{int(row['created_at']) // 300 * 300}".encode()
                )
            if rng.random() < 0.05:
                payloads.append(rng.choice(malformed_payloads))
            envelope = {
                "topic": topic,
                "shard": rng.randrange(2),
                "arrived_at": row["arrived_at"],
            }
            messages += [{**envelope, "payload": payload} for payload in payloads]
    messages.sort(key=lambda message: message["arrived_at"] + rng.randrange(200))
    return [
        {"msg_id": index * 5003, **message} for index, message in enumerate(messages)
    ]


def write_edge_case_tables(data_dir, seed: int = 0) -> None:
    rng = random.Random(seed)
    posts = _generate_posts(rng)
    comments = _generate_comments(rng)
    graph = _generate_graph(rng)
    likes = _generate_likes(rng, end=max(row["created_at"] for row in comments))
    events = {"posts": posts, "comments": comments, "likes": likes}
    file_datasets = {
        **events,
        **{name: graph[name] for name in ("persons", "forums", "places")},
        "members": [{**row, "joined_at": None} for row in graph["forum_members"]],
        "knows": graph["person_knows"],
    }
    topics = {
        **events,
        "posts": [row for row in posts if row["post_id"] < 400],
        "other": likes[:150],
    }
    tables = {
        "post_events": posts,
        "comment_events": comments,
        "like_events": likes,
        **graph,
        "watchlist": [
            {"person_id": person_id} for person_id in (1, 2, 3, 5, 8, 13, 129, 404, 505)
        ],
        "file_lines": _generate_file_lines(rng, file_datasets),
        "topic_messages": _generate_messages(rng, topics),
    }
    for name, rows in tables.items():
        rows = rng.sample(rows, len(rows))
        append_rows(data_dir, name, rows[::2])
        append_rows(data_dir, name, rows[1::2])
