"""DuckDB reference SQL for the graph queries, using plain self-joins. Fragments read the graph from the
``people``, ``member`` and ``friend`` CTEs."""

GRAPH_CTES = """
people AS MATERIALIZED (SELECT DISTINCT person_id FROM persons),
member AS MATERIALIZED (
    SELECT DISTINCT forum_id, person_id FROM forum_members WHERE forum_id IN (SELECT forum_id FROM forums)),
friend AS MATERIALIZED (SELECT DISTINCT person_id, friend_id FROM person_knows JOIN people USING (person_id))
"""

SCORE_CTES = """
overlap AS (
    SELECT person_id, candidate_id, count(*) FILTER (is_forum) AS n_forums,
           count(*) FILTER (NOT is_forum) AS n_friends, count(*) AS score
    FROM (
        SELECT a.person_id, b.person_id AS candidate_id, true AS is_forum FROM member a JOIN member b USING (forum_id)
        UNION ALL
        SELECT a.person_id, b.person_id, false FROM friend a JOIN friend b USING (friend_id))
    WHERE person_id <> candidate_id GROUP BY 1, 2),
scores AS (SELECT * FROM overlap o ANTI JOIN friend f ON f.person_id = o.person_id AND f.friend_id = o.candidate_id)
"""

RANK_EXPR = "(row_number() OVER (PARTITION BY {} ORDER BY score DESC, candidate_id))::INT AS rank_no"

_TOP_FIVE_SELECT = f"""
SELECT person_id, {RANK_EXPR.format("person_id")}, candidate_id, n_forums, n_friends, score
FROM scores JOIN people USING (person_id) QUALIFY rank_no <= 5
"""

UPSERT_PERSONS_SQL = """
SELECT person_id, line_id, first_name, last_name, gender, birthday, floor(epoch(created_at))::BIGINT AS created_ts,
       location_ip, browser_used
FROM persons QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY line_id DESC) = 1
"""

FORUM_ROSTERS_SQL = f"""
WITH {GRAPH_CTES}
SELECT forum_id, title, coalesce(ids, []) AS member_ids, len(member_ids) AS n_members
FROM (SELECT forum_id, first(title ORDER BY line_id DESC) AS title FROM forums GROUP BY 1)
LEFT JOIN (SELECT forum_id, list(person_id ORDER BY person_id) AS ids FROM member GROUP BY 1) USING (forum_id)
"""

FORUM_ROSTER_PAGES_SQL = f"""
WITH {GRAPH_CTES}
SELECT forum_id, (place - 1) // 100 + 1 AS page_no, list(person_id ORDER BY person_id) AS member_ids
FROM (SELECT *, row_number() OVER (PARTITION BY forum_id ORDER BY person_id) AS place FROM member) GROUP BY 1, 2
"""

PERSON_FRIENDS_SQL = f"""
WITH {GRAPH_CTES}
SELECT person_id, coalesce(ids, []) AS friend_ids, len(friend_ids) AS n_friends FROM people
LEFT JOIN (SELECT person_id, list(friend_id ORDER BY friend_id) AS ids FROM friend GROUP BY 1) USING (person_id)
"""

PERSON_FORUMS_SQL = f"""
WITH {GRAPH_CTES}
SELECT person_id, list(forum_id ORDER BY forum_id) AS forum_ids, count(*) AS n_forums FROM member GROUP BY 1
"""

COMMON_FORUMS_SQL = f"""
WITH {GRAPH_CTES}
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS n_forums
FROM member a JOIN member b USING (forum_id) WHERE a.person_id < b.person_id GROUP BY 1, 2
"""

MUTUAL_FRIENDS_SQL = f"""
WITH {GRAPH_CTES}
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS n_friends
FROM friend a JOIN friend b USING (friend_id) WHERE a.person_id < b.person_id GROUP BY 1, 2
"""

COLD_START_RECOMMENDATIONS_SQL = f"WITH {GRAPH_CTES}, {SCORE_CTES} {_TOP_FIVE_SELECT}"

RECOMMENDATION_HOLDOUT_SQL = f"""
WITH {GRAPH_CTES},
hidden AS (SELECT * FROM friend WHERE person_id <> friend_id AND (person_id::HUGEINT + friend_id) % 10 = 0),
visible AS (SELECT * FROM friend EXCEPT SELECT * FROM hidden),
suggested AS (WITH friend AS (SELECT * FROM visible), {SCORE_CTES} {_TOP_FIVE_SELECT}),
per_rank AS (
    SELECT r.range::INT AS rank_no, count(s.person_id) AS n_recommended, count(h.person_id) AS n_hits,
           (SELECT count(*) FROM hidden) AS n_hidden
    FROM range(1, 6) r LEFT JOIN suggested s ON s.rank_no = r.range
    LEFT JOIN hidden h ON h.person_id = s.person_id AND h.friend_id = s.candidate_id GROUP BY 1)
SELECT *, sum(n_hits) OVER (ORDER BY rank_no) / nullif(n_hidden, 0) AS recall FROM per_rank
"""

OVERLAP_HISTOGRAM_SQL = f"""
WITH {GRAPH_CTES}, {SCORE_CTES}
SELECT n_forums, n_friends, f.friend_id IS NOT NULL AS listed, count(*) AS n_pairs
FROM overlap o JOIN people USING (person_id)
LEFT JOIN friend f ON f.person_id = o.person_id AND f.friend_id = o.candidate_id GROUP BY 1, 2, 3
"""

EXACT_CANDIDATE_POOL_SQL = f"""
WITH {GRAPH_CTES}
SELECT a.person_id, count(DISTINCT forum_id) AS n_forums, count(DISTINCT b.person_id) AS pool
FROM member a JOIN member b USING (forum_id) GROUP BY 1
"""
