"""DuckDB SQL for the text and clustering queries. These operate on individual points rather than weighted cells.

DuckDB supports the Unicode Letter category but not the broader Alphabetic property, so these queries cannot
validate text that contains vowel signs.
"""

from threadpulse.plans.activity_sql import INTERACTIONS_SQL
from threadpulse.plans.threads_sql import (
    ALL_EVENTS_CTES,
    FIRST_VERSION_CTES,
    ON_TIME_EVENTS_CTES,
)

POINTS_CTES = rf"""
{FIRST_VERSION_CTES},
worded AS MATERIALIZED (
    SELECT post_id, person_id, ts, regexp_extract_all(
        lower(regexp_replace(translate(content, '?!.,;:', '      '), '[^\pL\p{{Nl}}\pZ\x09-\x0d\x85]', '', 'g')),
        '[^\pZ\x09-\x0d\x85]+') AS w
    FROM posts),
points AS MATERIALIZED (
    SELECT post_id, person_id, ts, least(list_unique(w), 64) / 64 AS x,
           least(list_unique(list_transform(range(1, len(w) - 1), lambda i: w[i] || ' ' || w[i + 1])), 64) / 64 AS y
    FROM worded WHERE len(w) >= 2),
reports AS MATERIALIZED (
    SELECT unnest(generate_series(min(ts) + 43200, max(ts) + 43200, 43200)) AS report_ts FROM posts),
start AS (SELECT range::INT AS j, (6 * range + 4) / 64 AS cx, ((25 * range + 6) % 64) / 64 AS cy FROM range(10))
"""

_SQUARED_DISTANCE = "(x - cx) * (x - cx) + (y - cy) * (y - cy)"

_NEAREST_INITIAL_CENTER_SELECT = f"""
SELECT post_id, x, y, j AS center_no, {_SQUARED_DISTANCE} AS sq_dist FROM points, start
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY sq_dist, j) = 1
"""

# `fits` lists the timestamps at which to fit a model. Each iteration either updates the centers or, on convergence,
# emits the retained centers with their cluster sizes and warm-starts the next fit from them.
_MODELS_CTES = f"""
iterations AS (
    SELECT (SELECT min(report_ts) FROM fits) AS report_ts, j, cx, cy, NULL::BIGINT AS n_points FROM start
    UNION ALL (
        WITH running AS (SELECT * FROM iterations WHERE n_points IS NULL),
        moved AS MATERIALIZED (
            SELECT report_ts, j, cx, cy, sum(x) / count(*) AS mx, sum(y) / count(*) AS my, count(*) AS n
            FROM (
                SELECT * FROM running JOIN points ON ts < report_ts
                QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY {_SQUARED_DISTANCE}, j) = 1)
            GROUP BY 1, 2, 3, 4),
        judged AS MATERIALIZED (
            SELECT *, count(*) OVER () = (SELECT count(*) FROM running)
                      AND sum((mx - cx) * (mx - cx) + (my - cy) * (my - cy)) OVER () < 0.00001 AS rests
            FROM moved),
        kept AS (SELECT *, row_number() OVER (ORDER BY j) - 1 AS place FROM judged WHERE rests AND n >= 30)
        SELECT report_ts, j, mx, my, NULL::BIGINT FROM judged WHERE NOT rests
        UNION ALL SELECT report_ts, j, cx, cy, n FROM kept
        UNION ALL
        SELECT f.report_ts, s.j, coalesce(k.cx, s.cx), coalesce(k.cy, s.cy), NULL::BIGINT
        FROM fits f, start s LEFT JOIN kept k ON k.place = s.j
        WHERE f.report_ts - 43200 IN (SELECT report_ts FROM judged WHERE rests))),
centers AS MATERIALIZED (SELECT * FROM iterations WHERE n_points IS NOT NULL),
distances AS MATERIALIZED (
    SELECT report_ts, post_id, person_id, ts, x, y, min({_SQUARED_DISTANCE}) AS d
    FROM points JOIN centers ON ts < report_ts GROUP BY ALL),
thresholds AS (
    SELECT report_ts, min(d) FILTER (i = p) AS percentile_dist,
           min(next_d) FILTER (i >= p AND next_d - d > 2 * (d - previous_d)) AS threshold
    FROM (
        SELECT report_ts, d, row_number() OVER sorted - 1 AS i, lag(d) OVER sorted AS previous_d,
               lead(d) OVER sorted AS next_d, floor(0.99 * count(*) OVER (PARTITION BY report_ts)) AS p
        FROM distances WINDOW sorted AS (PARTITION BY report_ts ORDER BY d, post_id))
    GROUP BY 1)
"""

REPORT_MODELS_CTES = f"""
fits AS MATERIALIZED (SELECT report_ts FROM reports JOIN points ON ts < report_ts GROUP BY 1 HAVING count(*) > 2000),
{_MODELS_CTES},
unusual AS (SELECT * FROM distances JOIN thresholds USING (report_ts) WHERE ts >= report_ts - 43200 AND d >= threshold)
"""

_WITH_ALL_EVENTS = f"WITH RECURSIVE {ALL_EVENTS_CTES}, {POINTS_CTES}"
_WITH_ON_TIME_EVENTS = f"WITH RECURSIVE {ON_TIME_EVENTS_CTES}, {POINTS_CTES}"
_WITH_SINGLE_MODEL = f"{_WITH_ALL_EVENTS}, fits AS MATERIALIZED (SELECT max(report_ts) AS report_ts FROM reports), {_MODELS_CTES}"
_IN_BATCH = "ts >= report_ts - 43200 AND ts < report_ts"

TEXT_POINTS_SQL = f"{_WITH_ALL_EVENTS} SELECT * FROM points"
KMEANS_ASSIGN_SQL = f"{_WITH_ALL_EVENTS} SELECT post_id, center_no, sq_dist FROM ({_NEAREST_INITIAL_CENTER_SELECT})"
KMEANS_CENTERS_SQL = f"{_WITH_SINGLE_MODEL} SELECT j AS center_no, cx AS x, cy AS y, n_points FROM centers"
UNUSUAL_ACTIVITY_SQL = f"{_WITH_ON_TIME_EVENTS}, {REPORT_MODELS_CTES} SELECT DISTINCT report_ts, person_id FROM unusual"

KMEANS_STEP_SQL = f"""
{_WITH_ALL_EVENTS}
SELECT center_no, sum(x) / count(*) AS x, sum(y) / count(*) AS y, count(*) AS n_points
FROM ({_NEAREST_INITIAL_CENTER_SELECT}) GROUP BY 1
"""

POST_BATCHES_SQL = f"""
{_WITH_ALL_EVENTS}
SELECT report_ts, (SELECT count(*) FROM posts WHERE {_IN_BATCH}) AS n_posts,
       (SELECT count(*) FROM points WHERE {_IN_BATCH}) AS n_points,
       (SELECT count(DISTINCT person_id) FROM posts WHERE {_IN_BATCH}) AS n_authors,
       (SELECT count(*) FROM points WHERE ts < report_ts) AS total_points,
       (SELECT count(*) > 2000 FROM points WHERE ts < report_ts) AS ready
FROM reports
"""

LATTICE_COUNTS_SQL = f"""
{_WITH_ALL_EVENTS}
SELECT report_ts, (x * 64)::INT AS x64, (y * 64)::INT AS y64, count(*) AS n_total,
       count(*) FILTER ({_IN_BATCH}) AS n_new
FROM reports JOIN points ON ts < report_ts GROUP BY 1, 2, 3
"""

STREAM_POINTS_SQL = f"""
{_WITH_ON_TIME_EVENTS}
SELECT report_ts, (x * 64)::INT AS x64, (y * 64)::INT AS y64, count(*) AS n_points
FROM reports JOIN points ON {_IN_BATCH} GROUP BY 1, 2, 3
"""

KMEANS_WARM_START_SQL = f"""
{_WITH_ALL_EVENTS}, {REPORT_MODELS_CTES}
SELECT report_ts, (row_number() OVER (PARTITION BY report_ts ORDER BY j) - 1)::INT AS center_no, cx AS x, cy AS y,
       n_points
FROM centers
"""

OUTLIER_THRESHOLD_SQL = f"""
{_WITH_SINGLE_MODEL}
SELECT count(*) AS n_points, min(percentile_dist) AS percentile_dist, min(threshold) AS threshold,
       count(*) FILTER (d IS NULL OR d >= threshold) AS n_outliers
FROM points LEFT JOIN distances USING (post_id) LEFT JOIN thresholds USING (report_ts)
"""

OUTLIER_POINTS_SQL = f"""
{_WITH_SINGLE_MODEL}
SELECT CASE WHEN d IS NULL OR d >= threshold THEN 'outlier' ELSE 'normal' END AS point_type, x, y,
       count(*) AS n_points, d AS sq_dist
FROM points LEFT JOIN distances USING (post_id, x, y) LEFT JOIN thresholds USING (report_ts) GROUP BY ALL
UNION ALL SELECT 'center', cx, cy, n_points, 0 FROM centers
"""

# Use the message id as the post id so that each row is treated as a separate post.
_ROW_POINTS = f"""
WITH pe AS (SELECT * REPLACE (msg_id AS post_id), 0 AS ts FROM post_events), ce AS (FROM comment_events), {POINTS_CTES}
SELECT post_id AS msg_id, x, y FROM points
"""

STREAM_SCORE_POSTS_SQL = f"""
{_WITH_SINGLE_MODEL}
SELECT msg_id, post_id, j AS center_no, {_SQUARED_DISTANCE} AS sq_dist,
       coalesce(j IS NULL OR sq_dist >= threshold, false) AS unusual
FROM ({_ROW_POINTS}) JOIN post_events USING (msg_id)
LEFT JOIN (FROM centers JOIN thresholds USING (report_ts)) ON true
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY sq_dist, j) = 1
"""

SUSPICIOUS_PEOPLE_SQL = f"""
{_WITH_ALL_EVENTS}, {REPORT_MODELS_CTES}
SELECT report_ts, person_id, count(*) AS n_posts, min(post_id) AS first_post_id, max(d) AS max_sq_dist
FROM unusual GROUP BY 1, 2
"""

SUSPECT_REACH_SQL = f"""
{_WITH_ALL_EVENTS}, {REPORT_MODELS_CTES}
SELECT u.person_id, count(DISTINCT report_ts) AS n_reports, max(report_ts) AS last_report_ts,
       count(DISTINCT u.post_id) AS n_posts, count(i.person_id) AS n_interactions,
       count(DISTINCT i.person_id) AS n_reached
FROM unusual u LEFT JOIN ({INTERACTIONS_SQL}) i ON i.post_id = u.post_id AND i.person_id <> u.person_id GROUP BY 1
"""
