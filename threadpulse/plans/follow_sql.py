"""DuckDB reference SQL for the follow queries. Enumerates and ranks all candidates for every report."""

from threadpulse.plans.activity_sql import INTERACTIONS_CTES
from threadpulse.plans.anomaly_sql import SUSPICIOUS_PEOPLE_SQL
from threadpulse.plans.graph_sql import GRAPH_CTES, RANK_EXPR, SCORE_CTES
from threadpulse.plans.threads_sql import ALL_EVENTS_CTES, ON_TIME_EVENTS_CTES

RECOMMENDATION_CTES = f"""
{INTERACTIONS_CTES}, {SCORE_CTES},
follow_hours AS (SELECT unnest(generate_series(t0 + 3600, latest + 3600, 3600)) AS report_ts FROM span),
active AS (SELECT DISTINCT report_ts, post_id FROM follow_hours JOIN log ON ts > report_ts - 14400 AND ts < report_ts),
interests AS MATERIALIZED (
    SELECT report_ts, person_id, post_id, min(ts) AS first_ts
    FROM active JOIN log USING (post_id) JOIN watchlist USING (person_id) WHERE ts < report_ts GROUP BY 1, 2, 3),
interest_forums AS (
    SELECT report_ts, i.person_id, forum_id, count(*) AS n_posts
    FROM interests i JOIN posts USING (post_id) WHERE ts < report_ts GROUP BY 1, 2, 3),
candidates AS (
    SELECT DISTINCT report_ts, i.person_id, m.person_id AS candidate_id
    FROM interest_forums i JOIN member m USING (forum_id)
    WHERE m.person_id <> i.person_id
      AND NOT EXISTS (SELECT 1 FROM friend f WHERE f.person_id = i.person_id AND f.friend_id = m.person_id)),
ranked AS (
    SELECT report_ts, person_id, {RANK_EXPR.format("report_ts, person_id")}, candidate_id, n_forums, n_friends, score
    FROM candidates JOIN scores USING (person_id, candidate_id)),
best AS (SELECT * FROM ranked WHERE rank_no <= 5)
"""

RECOMMENDATION_LISTS_SELECT = """
SELECT report_ts, person_id, coalesce(ids, []) AS recommended
FROM (SELECT DISTINCT report_ts, person_id FROM interests)
LEFT JOIN (SELECT report_ts, person_id, list(candidate_id ORDER BY rank_no) AS ids FROM best GROUP BY 1, 2)
USING (report_ts, person_id)
"""

_BASE_CTES = f"WITH RECURSIVE {ALL_EVENTS_CTES}, {GRAPH_CTES}, {RECOMMENDATION_CTES}"

POSTS_OF_INTEREST_SQL = f"{_BASE_CTES} SELECT * FROM interests"
INTEREST_FORUMS_SQL = f"{_BASE_CTES} SELECT * FROM interest_forums"
RECOMMENDATIONS_SQL = f"{_BASE_CTES} SELECT * FROM best"
WHO_TO_FOLLOW_SQL = f"WITH RECURSIVE {ON_TIME_EVENTS_CTES}, {GRAPH_CTES}, {RECOMMENDATION_CTES} {RECOMMENDATION_LISTS_SELECT}"

CANDIDATE_SCORES_SQL = f"""
WITH {GRAPH_CTES}, {SCORE_CTES}
SELECT person_id, candidate_id, n_forums, n_friends FROM scores JOIN watchlist USING (person_id)
"""

FOLLOW_CANDIDATES_SQL = f"""
{_BASE_CTES}
SELECT person_id, candidate_id, min(report_ts) AS first_report_ts, max(report_ts) AS last_report_ts,
       count(*) AS n_reports
FROM candidates GROUP BY 1, 2
"""

RECOMMENDATION_CHANGES_SQL = f"""
{_BASE_CTES},
present AS (SELECT report_ts, person_id, candidate_id FROM best),
past AS (
    SELECT h.report_ts, person_id, candidate_id FROM best JOIN follow_hours h ON h.report_ts = best.report_ts + 3600)
SELECT *, 'added' AS change_type FROM (FROM present EXCEPT FROM past)
UNION ALL SELECT *, 'removed' FROM (FROM past EXCEPT FROM present)
"""

RECOMMENDATIONS_WITHOUT_SUSPECTS_SQL = f"""
{_BASE_CTES},
flags AS MATERIALIZED ({SUSPICIOUS_PEOPLE_SQL}),
allowed AS (
    SELECT * EXCLUDE (rank_no) FROM ranked r
    ANTI JOIN flags f ON f.person_id = r.candidate_id AND f.report_ts <= r.report_ts)
SELECT report_ts, person_id, {RANK_EXPR.format("report_ts, person_id")}, candidate_id, score
FROM allowed QUALIFY rank_no <= 5
"""

RECOMMENDATIONS_EVERYONE_SQL = f"""
{_BASE_CTES},
active_now AS MATERIALIZED (SELECT * FROM active WHERE report_ts = (SELECT max(report_ts) FROM follow_hours)),
forums_now AS MATERIALIZED (
    SELECT DISTINCT report_ts, log.person_id, forum_id
    FROM active_now JOIN log USING (post_id) JOIN people USING (person_id) JOIN posts USING (post_id)),
reachable AS (
    SELECT DISTINCT report_ts, f.person_id, m.person_id AS candidate_id
    FROM forums_now f JOIN member m USING (forum_id))
SELECT report_ts, person_id, {RANK_EXPR.format("person_id")}, candidate_id, n_forums, n_friends, score
FROM reachable JOIN scores USING (person_id, candidate_id) QUALIFY rank_no <= 5
"""
