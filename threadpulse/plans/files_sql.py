"""DuckDB SQL for the file queries, computed directly from the archived lines."""

from threadpulse.defaults import SEND_RECORDS, TRACKED_PERSON_IDS
from threadpulse.plans.activity_sql import COMBINED_REPORTS_SELECT, INTERACTIONS_CTES
from threadpulse.plans.anomaly_sql import POINTS_CTES, REPORT_MODELS_CTES
from threadpulse.plans.follow_sql import (
    RECOMMENDATION_LISTS_SELECT,
    RECOMMENDATION_CTES,
)
from threadpulse.plans.topics_sql import (
    IP_ADDRESS,
    BROWSER,
    ID,
    TEXT,
    TIME,
    build_decode_sql,
    build_event_decode_ctes,
)

TABLE_RULES = {
    "persons": {
        "person_id": ID,
        "first_name": TEXT,
        "last_name": TEXT,
        "gender": "CASE WHEN @ IN ('male', 'female') THEN @ END",
        "birthday": r"CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d') THEN TRY_CAST(@ AS DATE) END",
        "created_at": TIME,
        "location_ip": IP_ADDRESS,
        "browser_used": BROWSER,
    },
    "forums": {"forum_id": ID, "title": TEXT, "created_at": TIME},
    "members": {"forum_id": ID, "person_id": ID, "joined_at": TEXT},
    "knows": {"person_id": ID, "friend_id": ID},
    "places": {
        "place_id": ID,
        "place_name": TEXT,
        "url": TEXT,
        "place_type": "CASE WHEN @ IN ('continent', 'country', 'city') THEN @ END",
    },
}

# Each token includes its trailing delimiter. With an unclosed quote, the tokens do not concatenate back to the line.
_SPLIT_QUOTED_FIELDS_SQL = r"""
SELECT * EXCLUDE (pieces), CASE WHEN array_to_string(pieces, '') = line || '|' THEN list_transform(pieces, lambda p:
    CASE WHEN p LIKE '"%'
    THEN replace(regexp_extract(p, '^"((?:[^"]|"")*)"(.*)\|$', 1), '""', '"')
        || regexp_extract(p, '^"((?:[^"]|"")*)"(.*)\|$', 2)
    ELSE p[:-2] END) ELSE [] END AS f
FROM (SELECT *, regexp_extract_all(line || '|', '(?:"(?:[^"]|"")*")?(?:[^"|][^|]*)?\|') AS pieces FROM records)
"""


def _build_table_decode_sql(dataset: str) -> str:
    rules = TABLE_RULES[dataset]
    lines_sql = f"{_SPLIT_QUOTED_FIELDS_SQL} WHERE dataset = '{dataset}'"
    return build_decode_sql(
        rules, lines_sql, f"len(f) <> {len(rules)} THEN 'field_count'"
    )


_RAW_TABLE_CTES = ",\n".join(
    f"raw_{name} AS MATERIALIZED ({_build_table_decode_sql(name)})"
    for name in TABLE_RULES
)

_FILE_CTES = f"""
WITH RECURSIVE records AS (SELECT * FROM file_lines WHERE line_no <> 1),
{build_event_decode_ctes("records")},
{_RAW_TABLE_CTES},
event_lines AS (FROM raw_posts UNION ALL BY NAME FROM raw_comments UNION ALL BY NAME FROM raw_likes),
pe AS (SELECT *, line_id AS msg_id, created_at AS ts FROM raw_posts WHERE reason IS NULL),
ce AS (SELECT *, line_id AS msg_id, created_at AS ts FROM raw_comments WHERE reason IS NULL),
le AS (SELECT *, created_at AS ts FROM raw_likes WHERE reason IS NULL),
people AS (
    SELECT person_id, first_name, last_name, gender, birthday, created_at AS created_ts, location_ip, browser_used
    FROM raw_persons WHERE reason IS NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY person_id)),
edge_lines AS (
    SELECT line_id, dataset, forum_id AS left_id, person_id AS right_id FROM raw_members
    WHERE reason IS NULL AND forum_id IN (SELECT forum_id FROM raw_forums WHERE reason IS NULL)
    UNION ALL
    SELECT line_id, dataset, person_id, friend_id FROM raw_knows JOIN people USING (person_id) WHERE reason IS NULL),
member AS (SELECT DISTINCT left_id AS forum_id, right_id AS person_id FROM edge_lines WHERE dataset = 'members'),
friend AS (SELECT DISTINCT left_id AS person_id, right_id AS friend_id FROM edge_lines WHERE dataset = 'knows')
"""

DECODE_PERSONS_SQL = f"{_FILE_CTES} SELECT * FROM people"
DECODE_EDGES_SQL = f"{_FILE_CTES} SELECT dataset, left_id, right_id, count(*) AS n_lines FROM edge_lines GROUP BY 1, 2, 3"
POST_STATS_FROM_FILES_SQL = (
    f"{_FILE_CTES}, {INTERACTIONS_CTES} {COMBINED_REPORTS_SELECT}"
)

WHO_TO_FOLLOW_FROM_FILES_SQL = f"""
{_FILE_CTES}, watchlist AS (SELECT unnest({list(TRACKED_PERSON_IDS)})::BIGINT AS person_id), {RECOMMENDATION_CTES} {RECOMMENDATION_LISTS_SELECT}
"""

DECODE_FORUMS_SQL = f"""
{_FILE_CTES}
SELECT forum_id, title, created_at AS created_ts, count(*) OVER (PARTITION BY forum_id) AS n_lines
FROM raw_forums WHERE reason IS NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY forum_id)
"""

DECODE_PLACES_SQL = f"""
{_FILE_CTES}
SELECT place_id, place_name, url, place_type
FROM raw_places WHERE reason IS NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY place_id)
"""

TABLE_FILE_REJECTS_SQL = f"""
{_FILE_CTES}
SELECT line_id, dataset, file_name, line_no, reason
FROM (FROM raw_persons UNION ALL BY NAME FROM raw_forums UNION ALL BY NAME FROM raw_places) WHERE reason IS NOT NULL
UNION ALL
SELECT line_id, dataset, file_name, line_no, coalesce(reason, 'unknown_left')
FROM (FROM raw_members UNION ALL BY NAME FROM raw_knows) WHERE line_id NOT IN (SELECT line_id FROM edge_lines)
"""

LOAD_FIRST_RECORDS_SQL = f"""
{_FILE_CTES}
SELECT line_id, dataset, row_number() OVER (PARTITION BY dataset ORDER BY line_id) AS record_no,
       CASE WHEN reason IS NULL THEN created_at END AS ts
FROM event_lines QUALIFY record_no <= 300
"""

LOAD_EVENT_LOG_SQL = f"""
{_FILE_CTES}
SELECT dataset, strftime(make_timestamp(created_at * 1000000), '%Y-%m-%d') AS event_day, count(*) AS n_lines,
       min(created_at) AS first_ts, max(created_at) AS last_ts, count(DISTINCT person_id) AS n_people
FROM event_lines WHERE reason IS NULL GROUP BY 1, 2
UNION ALL
SELECT dataset, 'rejected', count(*), NULL, NULL, NULL FROM event_lines WHERE reason IS NOT NULL GROUP BY 1
"""

LOAD_SOCIAL_GRAPH_SQL = f"""
{_FILE_CTES}
SELECT person_id, first_name, last_name,
       (SELECT count(*) FROM friend f WHERE f.person_id = p.person_id) AS n_friends,
       (SELECT count(*) FROM member m WHERE m.person_id = p.person_id) AS n_forums
FROM people p
"""

UNUSUAL_ACTIVITY_FROM_FILES_SQL = f"""
{_FILE_CTES}, {POINTS_CTES}, {REPORT_MODELS_CTES}
SELECT report_ts, (SELECT count(*) FROM points WHERE ts < r.report_ts) AS n_points,
       (SELECT count(*) FROM centers c WHERE c.report_ts = r.report_ts) AS n_centers, coalesce(ids, []) AS suspects
FROM reports r
LEFT JOIN (SELECT report_ts, list_sort(list(DISTINCT person_id)) AS ids FROM unusual GROUP BY 1) USING (report_ts)
"""

_PUBLISHED_CTES = f"""
WITH timed AS (
    SELECT line_id, dataset AS topic, line AS payload, {TIME.replace("@", "split_part(line, '|', 3)")} AS ts
    FROM file_lines WHERE line_no <> 1 AND dataset IN ('posts', 'comments', 'likes') AND ts IS NOT NULL),
marks AS (
    SELECT topic,
           unnest(range((SELECT arg_min(ts, line_id) FROM timed WHERE topic = 'posts'), max(ts) - 300, 300)) AS ts
    FROM timed GROUP BY 1)
"""

# Shard assignment for lines is unspecified, so this emits each watermark once per shard and omits the shard column.
PUBLISHED_PAYLOADS_SQL = f"""
{_PUBLISHED_CTES}
SELECT topic, payload, false AS is_mark, ts FROM timed
UNION ALL SELECT topic, 'Watermark|' || ts, true, ts FROM marks, range(4)
"""

REPLAY_TO_BROKER_SQL = f"""
{_PUBLISHED_CTES},
records AS (
    SELECT topic, NULL AS marked_shard, payload, ts + 1 AS record_ts, line_id FROM timed
    UNION ALL SELECT topic, range, 'Watermark|' || ts, ts, NULL FROM marks, range(4)),
valid AS (
    {_FILE_CTES}
    SELECT line_id FROM raw_posts WHERE reason IS NULL
    UNION ALL SELECT line_id FROM raw_comments WHERE reason IS NULL
    UNION ALL SELECT line_id FROM raw_likes WHERE reason IS NULL)
SELECT topic,
       row_number() OVER (PARTITION BY topic ORDER BY record_ts, line_id NULLS LAST, marked_shard) - 1 AS record_no,
       coalesce(marked_shard, record_no % 4)::INT AS shard, payload, record_ts,
       CASE WHEN line_id IS NULL THEN 'mark' WHEN line_id IN (FROM valid) THEN 'loaded' ELSE 'rejected' END AS outcome
FROM records
"""

SENT_KEY_RANGES_SQL = f"""
WITH sent AS (SELECT *, count(*) OVER (PARTITION BY topic) AS in_topic FROM ({REPLAY_TO_BROKER_SQL}))
SELECT record_no * (SELECT ceil(count(*) / {SEND_RECORDS})::BIGINT FROM sent) // in_topic AS part, topic, shard,
       min(record_no) AS first_key, max(record_no) AS last_key, count(*) AS n_records
FROM sent GROUP BY 1, 2, 3
"""
