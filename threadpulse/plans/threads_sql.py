"""DuckDB reference SQL for the thread queries, used to validate the Spark plans. Favors clarity over speed.

Fragments are lists of common table expressions. They read the events as ``pe``, ``ce`` and ``le``.
"""

ALL_EVENTS_CTES = """
pe AS (SELECT *, floor(epoch(created_at))::BIGINT AS ts FROM post_events),
ce AS (SELECT *, floor(epoch(created_at))::BIGINT AS ts FROM comment_events),
le AS (SELECT *, floor(epoch(created_at))::BIGINT AS ts FROM like_events)
"""

ON_TIME_FILTER = "epoch_us(arrived_at) - epoch_us(created_at) <= 300000000"

ON_TIME_EVENTS_CTES = f"""
pe AS (SELECT *, floor(epoch(created_at))::BIGINT AS ts FROM post_events WHERE {ON_TIME_FILTER}),
ce AS (SELECT *, floor(epoch(created_at))::BIGINT AS ts FROM comment_events WHERE {ON_TIME_FILTER}),
le AS (SELECT *, floor(epoch(created_at))::BIGINT AS ts FROM like_events WHERE {ON_TIME_FILTER})
"""

FIRST_VERSION_CTES = """
posts AS MATERIALIZED (
    SELECT * FROM pe QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY created_at, msg_id) = 1),
comments AS MATERIALIZED (
    SELECT * FROM ce QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY created_at, msg_id) = 1),
origin AS MATERIALIZED (SELECT min(ts) AS t0 FROM pe)
"""

LINK_CTES = f"""
{FIRST_VERSION_CTES},
slotted AS MATERIALIZED (SELECT comments.*, floor((ts - t0) / 300) AS slot FROM comments, origin),
walk AS (
    SELECT c.comment_id, p.post_id, c.ts, c.slot, 1::BIGINT AS depth
    FROM slotted c JOIN posts p ON p.post_id = c.reply_to_post_id, origin
    WHERE floor((p.ts - t0) / 300) <= c.slot
    UNION ALL
    SELECT c.comment_id, w.post_id, c.ts, c.slot, w.depth + 1
    FROM slotted c JOIN walk w ON w.comment_id = c.reply_to_comment_id
    WHERE c.reply_to_post_id IS NULL AND CASE WHEN w.depth = 1 THEN w.slot <= c.slot ELSE w.ts <= c.ts END),
links AS MATERIALIZED (
    SELECT comment_id, post_id, person_id, c.ts, reply_to_comment_id IS NOT NULL AS is_reply, depth,
           CASE WHEN depth > 1 THEN reply_to_comment_id END AS parent_id
    FROM walk JOIN comments c USING (comment_id))
"""

POST_INFO_SQL = f"""
WITH {ALL_EVENTS_CTES}, {FIRST_VERSION_CTES}
SELECT post_id, msg_id, person_id, ts, forum_id, tags, (SELECT count(*) FROM pe WHERE pe.post_id = p.post_id) AS n_rows
FROM posts p
"""

LINK_REPLIES_SQL = f"""
WITH RECURSIVE {ALL_EVENTS_CTES}, {LINK_CTES}
SELECT comment_id, post_id, person_id, ts, is_reply FROM links
"""

UNLINKED_COMMENTS_SQL = f"""
WITH RECURSIVE {ALL_EVENTS_CTES}, {LINK_CTES}
SELECT c.comment_id, c.person_id, c.ts, CASE
    WHEN c.reply_to_post_id IS NULL AND c.reply_to_comment_id IS NULL THEN 'no_parent'
    WHEN c.reply_to_post_id IS NOT NULL THEN CASE WHEN p.post_id IS NULL THEN 'unknown_post' ELSE 'before_parent' END
    WHEN up.comment_id IS NULL THEN 'unknown_comment'
    WHEN CASE WHEN up.reply_to_post_id IS NULL THEN up.ts > c.ts ELSE up.slot > c.slot END THEN 'before_parent'
    ELSE 'parent_unlinked' END AS reason
FROM slotted c
LEFT JOIN posts p ON p.post_id = c.reply_to_post_id
LEFT JOIN slotted up ON up.comment_id = c.reply_to_comment_id
WHERE c.comment_id NOT IN (SELECT comment_id FROM links)
"""

RECOVER_UNLINKED_COMMENTS_SQL = f"""
WITH RECURSIVE {ALL_EVENTS_CTES}, {LINK_CTES},
timeless AS (
    SELECT comment_id, post_id, 1::BIGINT AS depth FROM comments JOIN posts ON post_id = reply_to_post_id
    UNION ALL
    SELECT c.comment_id, post_id, depth + 1 FROM comments c JOIN timeless t ON t.comment_id = reply_to_comment_id
    WHERE reply_to_post_id IS NULL)
SELECT * FROM timeless WHERE comment_id NOT IN (SELECT comment_id FROM links)
"""

ORPHAN_THREADS_SQL = f"""
WITH RECURSIVE {ALL_EVENTS_CTES}, {LINK_CTES},
orphans AS MATERIALIZED (SELECT * FROM comments WHERE comment_id NOT IN (SELECT comment_id FROM links)),
edges AS MATERIALIZED (
    SELECT comment_id AS child, reply_to_comment_id AS parent FROM orphans
    WHERE reply_to_post_id IS NULL AND reply_to_comment_id IN (SELECT comment_id FROM orphans)),
above AS (
    SELECT child, parent FROM edges
    UNION SELECT a.child, e.parent FROM above a JOIN edges e ON e.child = a.parent),
connected AS (
    SELECT comment_id, comment_id AS other FROM orphans
    UNION
    SELECT comment_id, b FROM connected
    JOIN (SELECT child AS a, parent AS b FROM edges UNION SELECT parent, child FROM edges) ON a = other)
SELECT thread_id, count(*) AS n_comments, count(DISTINCT person_id) AS n_people,
       bool_or(comment_id IN (SELECT child FROM above WHERE child = parent)) AS has_cycle
FROM (SELECT comment_id, min(other) AS thread_id FROM connected GROUP BY 1) JOIN orphans USING (comment_id)
GROUP BY 1
"""

THREAD_SHAPES_SQL = f"""
WITH RECURSIVE {ALL_EVENTS_CTES}, {LINK_CTES}
SELECT post_id, count(*) AS n_linked, max(depth) AS max_depth, max(width) AS max_width,
       count(*) FILTER (is_leaf) AS n_leaves, first(comment_id ORDER BY depth DESC, comment_id) AS deepest_comment_id
FROM (
    SELECT *, count(*) OVER (PARTITION BY post_id, depth) AS width,
           comment_id NOT IN (SELECT parent_id FROM links WHERE parent_id IS NOT NULL) AS is_leaf
    FROM links)
GROUP BY 1
"""

STREAM_DEDUP_COMMENTS_SQL = f"""
WITH {ON_TIME_EVENTS_CTES}, {FIRST_VERSION_CTES}
SELECT comment_id, msg_id, person_id, ts, reply_to_post_id, reply_to_comment_id FROM comments
"""

STREAM_LINK_REPLIES_SQL = f"""
WITH RECURSIVE {ON_TIME_EVENTS_CTES}, {LINK_CTES}
SELECT comment_id, post_id, person_id, ts, is_reply, t0 + 300 * (floor((ts - t0) / 300)::BIGINT + 1) AS tick_ts
FROM links, origin
"""
