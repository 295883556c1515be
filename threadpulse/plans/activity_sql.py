"""DuckDB SQL for the engagement queries. Each follows its definition by range-joining report times to interactions."""

from threadpulse.plans.threads_sql import (
    ALL_EVENTS_CTES,
    FIRST_VERSION_CTES,
    LINK_CTES,
    ON_TIME_EVENTS_CTES,
)

INTERACTIONS_CTES = f"""
{LINK_CTES},
log AS MATERIALIZED (
    SELECT DISTINCT 'like' AS kind, post_id, person_id, ts, NULL::BIGINT AS comment_id FROM le
    UNION ALL
    SELECT CASE WHEN is_reply THEN 'reply' ELSE 'comment' END, post_id, person_id, ts, comment_id FROM links),
span AS MATERIALIZED (
    SELECT t0, (SELECT max(ts) FROM (SELECT ts FROM pe UNION SELECT ts FROM ce UNION SELECT ts FROM le)) AS latest,
           t0 + 300 * (floor(((SELECT min(ts) FROM log) - t0) / 300)::BIGINT + 1) AS first_tick
    FROM origin),
ticks AS (SELECT unnest(generate_series(first_tick, latest + 300, 300)) AS report_ts FROM span),
half_hours AS (
    SELECT unnest(generate_series(t0 + 2100, greatest(latest, t0 + 300) + 1800, 1800)) AS report_ts FROM span),
hours AS (
    SELECT unnest(generate_series(first_tick + 3600, greatest(latest, first_tick) + 3600, 3600)) AS report_ts
    FROM span)
"""

IN_WINDOW = "ts > report_ts - 43200 AND ts < report_ts"

COUNTS_SELECT = """
SELECT report_ts, post_id,
       count(*) FILTER (kind = 'comment') AS n_comments, count(*) FILTER (kind = 'reply') AS n_replies
FROM half_hours JOIN log ON ts < report_ts GROUP BY 1, 2 HAVING max(ts) > report_ts - 43200
"""

ENGAGED_SELECT = """
SELECT report_ts, post_id, count(DISTINCT person_id) AS n_people
FROM hours JOIN log ON ts < report_ts GROUP BY 1, 2 HAVING max(ts) > report_ts - 43200
"""

COMBINED_REPORTS_SELECT = f"""
SELECT 'counts' AS report, * FROM ({COUNTS_SELECT}) UNION ALL BY NAME SELECT 'engaged' AS report, * FROM ({ENGAGED_SELECT})
"""

_WITH_ALL_EVENTS = f"WITH RECURSIVE {ALL_EVENTS_CTES}, {INTERACTIONS_CTES}"
_WITH_ON_TIME_EVENTS = f"WITH RECURSIVE {ON_TIME_EVENTS_CTES}, {INTERACTIONS_CTES}"

INTERACTIONS_SQL = f"{_WITH_ALL_EVENTS} SELECT * FROM log"
POST_COUNTS_SQL = f"{_WITH_ALL_EVENTS} {COUNTS_SELECT}"
ENGAGED_USERS_SQL = f"{_WITH_ALL_EVENTS} {ENGAGED_SELECT}"
POST_STATS_SQL = f"{_WITH_ON_TIME_EVENTS} {COMBINED_REPORTS_SELECT}"
STREAM_FIRST_ENGAGEMENTS_SQL = f"{_WITH_ON_TIME_EVENTS} SELECT post_id, person_id, min(ts) AS first_ts FROM log GROUP BY 1, 2"

ACTIVE_POSTS_SQL = f"""
{_WITH_ALL_EVENTS}
SELECT report_ts, post_id, max(ts) AS last_ts FROM half_hours JOIN log ON {IN_WINDOW} GROUP BY 1, 2
"""

ACTIVE_POSTS_STICKY_SQL = f"""
{_WITH_ALL_EVENTS},
checks AS (SELECT DISTINCT post_id, t0 + 300 * ceil((ts + 43200 - t0) / 300)::BIGINT AS tick FROM log, origin),
expiry AS (
    SELECT post_id, min(tick) AS expired_at FROM checks c
    WHERE (SELECT max(ts) FROM log WHERE log.post_id = c.post_id AND ts < tick - 300) <= tick - 43200
    GROUP BY 1)
SELECT report_ts, post_id, max(ts) AS last_ts
FROM log JOIN expiry USING (post_id) JOIN half_hours ON ts < report_ts AND report_ts < expired_at
GROUP BY 1, 2
"""

ACTIVE_INTERVALS_SQL = f"""
{_WITH_ALL_EVENTS},
all_ticks AS (SELECT unnest(generate_series(first_tick, latest + 43200, 300)) AS report_ts FROM span),
active AS (
    SELECT *, report_ts - 300 * row_number() OVER (PARTITION BY post_id ORDER BY report_ts) AS run
    FROM (SELECT DISTINCT post_id, report_ts FROM all_ticks JOIN log ON {IN_WINDOW})),
runs AS (SELECT post_id, min(report_ts) AS first_tick, max(report_ts) AS last_tick FROM active GROUP BY post_id, run)
SELECT post_id, row_number() OVER (PARTITION BY post_id ORDER BY first_tick) AS run_no, first_tick, last_tick,
       (SELECT count(*) FROM log WHERE log.post_id = r.post_id AND ts >= first_tick - 300 AND ts < last_tick)
           AS n_interactions
FROM runs r
"""

_TICK_STATES_CTES = f"""
active AS MATERIALIZED (SELECT DISTINCT report_ts, post_id, true AS is_active FROM ticks JOIN log ON {IN_WINDOW}),
states AS (
    SELECT * FROM active
    FULL JOIN (SELECT report_ts + 300 AS report_ts, post_id, true AS was_active FROM active) USING (report_ts, post_id))
"""

ACTIVE_POST_GAUGE_SQL = f"""
{_WITH_ALL_EVENTS}, {_TICK_STATES_CTES}
SELECT report_ts AS tick_ts, count(is_active) AS n_active,
       count(is_active) FILTER (was_active IS NULL) AS n_started,
       count(was_active) FILTER (is_active IS NULL) AS n_expired
FROM ticks LEFT JOIN states USING (report_ts) GROUP BY 1
"""

STREAM_POST_EXPIRY_SQL = f"""
{_WITH_ON_TIME_EVENTS}, {_TICK_STATES_CTES}
SELECT post_id, report_ts AS tick_ts, CASE WHEN is_active THEN 'active' ELSE 'expired' END AS new_state,
       (SELECT max(ts) FROM log WHERE log.post_id = s.post_id AND ts < s.report_ts) AS last_ts
FROM states s JOIN ticks USING (report_ts) WHERE is_active IS NULL OR was_active IS NULL
"""

ACTIVE_POST_PEOPLE_SQL = f"""
{_WITH_ALL_EVENTS},
active AS (
    SELECT DISTINCT report_ts, post_id FROM (SELECT max(report_ts) AS report_ts FROM ticks) JOIN log ON {IN_WINDOW})
SELECT report_ts AS tick_ts, post_id, person_id, min(ts) AS first_ts, max(ts) AS last_ts
FROM active JOIN log USING (post_id) GROUP BY 1, 2, 3
"""

ENGAGED_USERS_WINDOWED_SQL = f"""
{_WITH_ALL_EVENTS}
SELECT report_ts, post_id, count(DISTINCT person_id) AS n_people,
       count(DISTINCT person_id) FILTER (first_ts > report_ts - 43200) AS n_new
FROM hours JOIN (SELECT *, min(ts) OVER (PARTITION BY post_id, person_id) AS first_ts FROM log) ON {IN_WINDOW}
GROUP BY 1, 2
"""

TOP_ACTIVE_POSTS_SQL = f"""
{_WITH_ALL_EVENTS},
recent AS (SELECT report_ts, post_id, count(*) AS n_recent FROM half_hours JOIN log ON {IN_WINDOW} GROUP BY 1, 2)
SELECT report_ts, (row_number() OVER (PARTITION BY report_ts ORDER BY n_recent DESC, post_id))::INT AS rank_no,
       post_id, n_recent, person_id AS author_id, forum_id
FROM recent LEFT JOIN posts USING (post_id) QUALIFY rank_no <= 10
"""

FORUM_ACTIVITY_SQL = f"""
{_WITH_ALL_EVENTS},
happenings AS (
    SELECT forum_id, ts, 'post' AS kind, NULL::BIGINT AS person_id FROM posts
    UNION ALL SELECT forum_id, log.ts, kind, log.person_id FROM log JOIN posts USING (post_id)),
titles AS (SELECT forum_id, first(title ORDER BY line_id DESC) AS title FROM forums GROUP BY 1)
SELECT forum_id, make_timestamp(ts * 1000000)::DATE AS event_day, title,
       count(*) FILTER (kind = 'post') AS n_posts, count(*) FILTER (kind = 'like') AS n_likes,
       count(*) FILTER (kind = 'comment') AS n_comments, count(*) FILTER (kind = 'reply') AS n_replies,
       count(DISTINCT person_id) AS n_people, count(DISTINCT person_id) FILTER (is_member) AS n_members
FROM happenings JOIN titles USING (forum_id)
LEFT JOIN (SELECT DISTINCT forum_id, person_id, true AS is_member FROM forum_members) USING (forum_id, person_id)
GROUP BY 1, 2, 3
"""

PLACE_ACTIVITY_SQL = f"""
WITH {ALL_EVENTS_CTES}, {FIRST_VERSION_CTES}
SELECT place_id, place_name, place_type, count(*) FILTER (is_post) AS n_posts,
       count(*) FILTER (NOT is_post) AS n_comments, count(DISTINCT person_id) AS n_people
FROM (SELECT place_id, person_id, true AS is_post FROM posts UNION ALL SELECT place_id, person_id, false FROM comments)
LEFT JOIN places USING (place_id) GROUP BY 1, 2, 3
"""

INTEREST_TAGS_SQL = f"""
{_WITH_ALL_EVENTS},
counted AS (
    SELECT person_id, tag_id, count(DISTINCT post_id) AS n_posts
    FROM log JOIN (SELECT post_id, unnest(tags) AS tag_id FROM posts) USING (post_id)
    WHERE tag_id IS NOT NULL GROUP BY 1, 2)
SELECT person_id, (row_number() OVER (PARTITION BY person_id ORDER BY n_posts DESC, tag_id))::INT AS rank_no,
       tag_id, n_posts
FROM counted QUALIFY rank_no <= 5
"""

MERGE_POST_TOTALS_SQL = f"""
{_WITH_ALL_EVENTS}
SELECT post_id, count(*) FILTER (kind = 'like') AS n_likes, count(*) FILTER (kind = 'comment') AS n_comments,
       count(*) FILTER (kind = 'reply') AS n_replies, count(DISTINCT person_id) AS n_people,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM log GROUP BY 1
"""

LATE_CORRECTIONS_SQL = f"""
SELECT report_ts, post_id,
       CASE WHEN p.n_comments IS NULL THEN 'insert' WHEN c.n_comments IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       p.n_comments AS old_comments, p.n_replies AS old_replies, c.n_comments, c.n_replies
FROM ({_WITH_ON_TIME_EVENTS} {COUNTS_SELECT}) p FULL JOIN ({POST_COUNTS_SQL}) c USING (report_ts, post_id)
WHERE p.n_comments IS DISTINCT FROM c.n_comments OR p.n_replies IS DISTINCT FROM c.n_replies
"""
