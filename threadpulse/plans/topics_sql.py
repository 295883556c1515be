"""DuckDB reference SQL for the topic queries, plus the field parsing rules shared with the file queries."""

from threadpulse.plans.activity_sql import COMBINED_REPORTS_SELECT, INTERACTIONS_CTES

# Each rule is a SQL template that parses the string substituted for @, returning null if it is invalid.
ID = r"CASE WHEN regexp_full_match(@, '\+?[0-9]+') AND TRY_CAST(@ AS HUGEINT) <= 4294967295 THEN @::BIGINT END"
TEXT = "nullif(@, '')"
TIME = r"""CASE WHEN regexp_full_match(
    @, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
    THEN epoch(TRY_CAST(regexp_replace(@, '\.\d+', '') AS TIMESTAMPTZ))::BIGINT END"""
IP_ADDRESS = r"""CASE WHEN regexp_full_match(@, '\d{1,3}(\.\d{1,3}){3}')
    AND list_max(TRY_CAST(string_split(@, '.') AS INT[])) <= 255 THEN @ END"""
BROWSER = "CASE WHEN @ IN ('Chrome', 'Firefox', 'Internet Explorer', 'Opera', 'Safari') THEN @ END"
_TAG_IDS = rf"""list_transform(
    string_split(translate(regexp_replace(@, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '[]', ''), ', '),
    lambda piece: {ID.replace("@", "piece")})"""
TAGS = f"CASE WHEN @ = '' THEN [] WHEN list_count({_TAG_IDS}) = len({_TAG_IDS}) THEN {_TAG_IDS} END"

EVENT_RULES = {
    "posts": {
        "post_id": ID,
        "person_id": ID,
        "created_at": TIME,
        "image_file": TEXT,
        "location_ip": IP_ADDRESS,
        "browser_used": TEXT,
        "lang": TEXT,
        "content": TEXT,
        "tags": TAGS,
        "forum_id": ID,
        "place_id": ID,
    },
    "comments": {
        "comment_id": ID,
        "person_id": ID,
        "created_at": TIME,
        "location_ip": IP_ADDRESS,
        "browser_used": BROWSER,
        "content": TEXT,
        "reply_to_post_id": ID,
        "reply_to_comment_id": ID,
        "place_id": ID,
    },
    "likes": {"person_id": ID, "post_id": ID, "created_at": TIME},
}


def build_decode_sql(rules: dict[str, str], source: str, malformed_case: str) -> str:
    """Build a query that parses the source's string list ``f`` into typed columns and a rejection ``reason``."""
    column_exprs = ", ".join(
        f"{rule.replace('@', f'f[{index}]')} AS {name}"
        for index, (name, rule) in enumerate(rules.items(), 1)
    )
    required_fields = [
        name
        for name, rule in rules.items()
        if rule != TEXT and not name.startswith("reply_to")
    ]
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in required_fields
    )
    reason_expr = f"CASE WHEN {malformed_case} {null_checks} END AS reason"
    return f"SELECT * EXCLUDE (f), {reason_expr} FROM (SELECT *, {column_exprs} FROM ({source}))"


def build_event_decode_ctes(source: str) -> str:
    """Build the ``raw_posts``, ``raw_comments`` and ``raw_likes`` CTEs from a source with ``dataset`` and ``line``."""
    ctes = []
    for name, rules in EVENT_RULES.items():
        split_lines_sql = f"SELECT *, string_split(line, '|') AS f FROM {source} WHERE dataset = '{name}'"
        too_few_fields_case = f"len(f) < {len(rules)} THEN 'too_few_fields'"
        ctes.append(
            f"raw_{name} AS MATERIALIZED ({build_decode_sql(rules, split_lines_sql, too_few_fields_case)})"
        )
    return ",\n".join(ctes)


_MESSAGE_CTES = f"""
WITH RECURSIVE texts AS MATERIALIZED (SELECT *, topic AS dataset, try(decode(payload)) AS line FROM topic_messages),
marks AS MATERIALIZED (
    SELECT msg_id, topic, shard, arrived_at, TRY_CAST(split_part(line, '|', 2) AS BIGINT) AS mark_ts FROM texts
    WHERE split_part(line, '|', 1) = 'Watermark' AND regexp_full_match(split_part(line, '|', 2), '[0-9]{{1,18}}')),
clocks AS (
    SELECT msg_id, topic, shard, mark_ts, max(mark_ts) OVER (PARTITION BY topic, shard ORDER BY msg_id) AS clock_ts,
           mark_ts < clock_ts AS stale
    FROM marks),
{build_event_decode_ctes("texts")},
checked AS (
    SELECT msg_id, created_at AS ts, reason
    FROM (FROM raw_posts UNION ALL BY NAME FROM raw_comments UNION ALL BY NAME FROM raw_likes)),
messages AS (
    SELECT msg_id, topic, shard, arrived_at, ts, CASE
        WHEN payload IS NULL THEN 'null_payload'
        WHEN line IS NULL THEN 'encoding'
        WHEN split_part(line, '|', 1) = 'Watermark' THEN 'mark'
        WHEN topic NOT IN ('posts', 'comments', 'likes') THEN 'topic'
        ELSE reason END AS reason
    FROM texts LEFT JOIN checked USING (msg_id) WHERE msg_id NOT IN (SELECT msg_id FROM marks))
"""

DECODE_POSTS_SQL = f"""
{_MESSAGE_CTES}
SELECT msg_id, post_id, person_id, created_at AS ts, image_file, location_ip, browser_used, lang, content, tags,
       forum_id, place_id
FROM raw_posts WHERE reason IS NULL
"""

DECODE_COMMENTS_SQL = f"""
{_MESSAGE_CTES}
SELECT msg_id, comment_id, person_id, created_at AS ts, location_ip, browser_used, content, reply_to_post_id,
       reply_to_comment_id, place_id
FROM raw_comments WHERE reason IS NULL
"""

DECODE_LIKES_SQL = f"""
{_MESSAGE_CTES}
SELECT msg_id, person_id, post_id, created_at AS ts FROM raw_likes WHERE reason IS NULL
"""

DECODE_REJECTS_SQL = f"{_MESSAGE_CTES} SELECT msg_id, topic, reason FROM messages WHERE reason IS NOT NULL"
WATERMARK_PROGRESS_SQL = f"{_MESSAGE_CTES} SELECT * FROM clocks"

_GLOBAL_WATERMARK_CTES = """
states AS (
    SELECT instant, (
        SELECT max(mark_ts) FROM marks m WHERE m.topic = s.topic AND m.shard = s.shard AND arrived_at <= instant
    ) AS clock
    FROM (SELECT DISTINCT arrived_at AS instant FROM marks), (SELECT DISTINCT topic, shard FROM topic_messages) s),
frontier AS MATERIALIZED (
    SELECT frontier_ts, min(instant) AS reached_at, floor(epoch(reached_at))::BIGINT AS reached_ts
    FROM (SELECT instant, min(clock) AS frontier_ts FROM states GROUP BY 1 HAVING count(clock) = count(*)) GROUP BY 1)
"""

JOINT_FRONTIER_SQL = f"""
{_MESSAGE_CTES}, {_GLOBAL_WATERMARK_CTES}
SELECT frontier_ts, reached_ts, reached_ts - frontier_ts AS lag_s FROM frontier
"""

_WITHIN_WATERMARK_FILTER = """
reason IS NULL AND NOT EXISTS (FROM frontier WHERE reached_at < arrived_at AND frontier_ts > created_at + 300)
"""
_INTERACTIONS_UNTIL_EXPIRY_CTES = INTERACTIONS_CTES.replace(
    "(SELECT max(ts) FROM", "(SELECT max(ts) + 43200 FROM"
)

RELEASE_REPORTS_ON_MARKS_SQL = f"""
{_MESSAGE_CTES}, {_GLOBAL_WATERMARK_CTES},
pe AS (SELECT *, created_at AS ts FROM raw_posts WHERE {_WITHIN_WATERMARK_FILTER}),
ce AS (SELECT *, created_at AS ts FROM raw_comments WHERE {_WITHIN_WATERMARK_FILTER}),
le AS (SELECT *, created_at AS ts FROM raw_likes WHERE {_WITHIN_WATERMARK_FILTER}),
{_INTERACTIONS_UNTIL_EXPIRY_CTES}
SELECT report, report_ts, (SELECT min(reached_ts) FROM frontier WHERE frontier_ts >= report_ts + 300) AS released_ts,
       count(*) AS n_posts, sum(n_comments)::BIGINT AS sum_comments, sum(n_replies)::BIGINT AS sum_replies,
       sum(n_people)::BIGINT AS sum_people
FROM ({COMBINED_REPORTS_SELECT}) WHERE report_ts + 300 <= (SELECT max(frontier_ts) FROM frontier) GROUP BY 1, 2
"""

REORDER_BUFFER_SQL = f"""
{_MESSAGE_CTES},
held AS (
    SELECT msg_id, topic, shard, ts, (
        SELECT min(c.msg_id) FROM clocks c
        WHERE NOT stale AND c.topic = m.topic AND c.shard = m.shard AND c.msg_id > m.msg_id
    ) AS release_msg_id
    FROM messages m WHERE reason IS NULL)
SELECT *, CASE WHEN release_msg_id IS NOT NULL
    THEN row_number() OVER (PARTITION BY release_msg_id ORDER BY ts, msg_id) END AS release_no
FROM held
"""

_LOADED_FILTER = "reason IS NULL AND floor(epoch(arrived_at)) - created_at <= 300"

POST_STATS_FROM_TOPICS_SQL = f"""
{_MESSAGE_CTES},
pe AS (SELECT *, created_at AS ts FROM raw_posts WHERE {_LOADED_FILTER}),
ce AS (SELECT *, created_at AS ts FROM raw_comments WHERE {_LOADED_FILTER}),
le AS (SELECT *, created_at AS ts FROM raw_likes WHERE {_LOADED_FILTER}),
{INTERACTIONS_CTES}
{COMBINED_REPORTS_SELECT}
"""

INGEST_TOPICS_SQL = f"""
{_MESSAGE_CTES},
outcomes AS (
    SELECT msg_id, topic, shard, 'mark' AS outcome FROM marks
    UNION ALL
    SELECT msg_id, topic, shard, CASE
        WHEN reason IS NOT NULL THEN 'rejected' WHEN floor(epoch(arrived_at)) - ts > 300 THEN 'late' ELSE 'loaded' END
    FROM messages)
SELECT topic, shard, outcome, count(*) AS n_messages, min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id
FROM outcomes GROUP BY 1, 2, 3
"""

SHARD_PROGRESS_SQL = f"""
{_MESSAGE_CTES}
SELECT topic, shard, floor(epoch(max(arrived_at)))::BIGINT AS arrived_ts, max(mark_ts) AS clock_ts,
       (SELECT max(mark_ts) FROM marks) - clock_ts AS lag_s
FROM topic_messages LEFT JOIN (SELECT msg_id, mark_ts FROM marks) USING (msg_id) GROUP BY 1, 2
"""

MISSED_EVENTS_SQL = f"""
{_MESSAGE_CTES}, {_GLOBAL_WATERMARK_CTES}
SELECT msg_id, topic, shard, ts, floor(epoch(arrived_at))::BIGINT AS arrived_ts FROM messages
WHERE reason IS NULL AND EXISTS (FROM frontier WHERE reached_at < arrived_at AND frontier_ts > ts + 300)
"""

CATCH_UP_TOPICS_SQL = f"""
{_MESSAGE_CTES},
placed AS (
    SELECT t.topic, t.shard, mark_ts, ts, reason, count(*) OVER (PARTITION BY t.topic, t.shard) AS n,
           row_number() OVER (PARTITION BY t.topic, t.shard ORDER BY t.msg_id) - 1 AS place
    FROM topic_messages t LEFT JOIN marks k ON k.msg_id = t.msg_id LEFT JOIN messages m ON m.msg_id = t.msg_id),
stepped AS MATERIALIZED (
    SELECT step_no::INT AS step_no, placed.*, step_no * n // 4 AS next_offset, place < next_offset AS is_read
    FROM placed, range(1, 5) steps(step_no)),
positions AS MATERIALIZED (
    SELECT step_no, topic, shard, max(mark_ts) FILTER (is_read) AS clock_ts FROM stepped GROUP BY ALL),
frontiers AS (
    SELECT step_no, CASE WHEN count(clock_ts) = count(*) THEN min(clock_ts) END AS frontier_ts
    FROM positions GROUP BY 1)
SELECT step_no, topic, shard, next_offset, clock_ts, frontier_ts,
       count(*) FILTER (is_read AND reason IS NULL AND ts + 300 < frontier_ts) AS n_passed,
       count(ts) FILTER (is_read AND reason IS NULL) - n_passed AS n_held,
       count(reason) FILTER (is_read) AS n_rejected
FROM stepped JOIN positions USING (step_no, topic, shard) JOIN frontiers USING (step_no) GROUP BY 1, 2, 3, 4, 5, 6
"""
