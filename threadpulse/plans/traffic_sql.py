"""DuckDB SQL implementations of the stream health queries."""

from threadpulse.operators.rollups import FOREIGN_KEYS
from threadpulse.plans.threads_sql import ALL_EVENTS_CTES, ON_TIME_FILTER

_EVENT_CTES = f"""
WITH {ALL_EVENTS_CTES},
every_event AS (
    SELECT 'post' AS event_type, post_id AS ref_id, person_id, ts, created_at, arrived_at FROM pe
    UNION ALL SELECT 'comment', comment_id, person_id, ts, created_at, arrived_at FROM ce
    UNION ALL SELECT 'like', post_id, person_id, ts, created_at, arrived_at FROM le)
"""

TICK_ASSIGN_SQL = f"""
{_EVENT_CTES}
SELECT *, (sum(n_events) OVER (PARTITION BY event_type ORDER BY tick_ts))::BIGINT AS n_so_far
FROM (
    SELECT event_type, t0 + 300 * (floor((ts - t0) / 300)::BIGINT + 1) AS tick_ts,
           count(*) AS n_events, min(ts) AS first_ts, max(ts) AS last_ts
    FROM every_event, (SELECT coalesce(min(ts), 0) AS t0 FROM pe) GROUP BY 1, 2)
"""

LATE_EVENTS_SQL = f"""
{_EVENT_CTES}
SELECT event_type, ref_id, person_id, ts, floor(epoch(arrived_at))::BIGINT AS arrived_ts
FROM every_event WHERE NOT {ON_TIME_FILTER}
"""

STREAM_TRAFFIC_SQL = f"""
{_EVENT_CTES},
on_time AS (SELECT * FROM every_event WHERE {ON_TIME_FILTER})
SELECT event_type, 300 * (floor(ts / 300)::BIGINT + 1) AS window_end, count(*) AS n_events,
       max(floor(epoch(arrived_at))::BIGINT - ts) AS max_delay_s
FROM on_time GROUP BY 1, 2
"""

STREAM_ORDERED_EVENTS_SQL = f"""
{_EVENT_CTES}
SELECT t0 + 300 * (floor((ts - t0) / 300)::BIGINT + 1) AS tick_ts, ts, event_type, ref_id, person_id,
       row_number() OVER (PARTITION BY tick_ts ORDER BY ts, event_type, ref_id, person_id) AS release_no
FROM every_event, (SELECT coalesce(min(ts), 0) AS t0 FROM pe WHERE {ON_TIME_FILTER}) WHERE {ON_TIME_FILTER}
"""

DELAY_BOUND_SWEEP_SQL = f"""
{_EVENT_CTES},
lags AS (
    SELECT event_type, greatest(0, max(ts) OVER earlier - ts) AS lag_s FROM every_event
    WINDOW earlier AS (
        PARTITION BY event_type ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT event_type, bound_s, count(*) AS n_events, count(*) FILTER (lag_s > bound_s) AS n_lost, max(lag_s) AS max_lag_s
FROM lags, (SELECT unnest([0, 60, 300, 900, 3600, 43200])::BIGINT AS bound_s) GROUP BY 1, 2
"""

SORTED_DAILY_DELAYS_SQL = f"""
{_EVENT_CTES}
SELECT event_type, make_timestamp(ts * 1000000)::DATE AS event_day,
       list_sort(list(floor(epoch(arrived_at))::BIGINT - ts)) AS delays
FROM every_event GROUP BY 1, 2
"""

DAILY_LIKES_SQL = f"""
WITH {ALL_EVENTS_CTES}
SELECT *, (sum(n_likes) OVER (PARTITION BY event_day))::BIGINT AS day_likes
FROM (SELECT make_timestamp(ts * 1000000)::DATE AS event_day, post_id, count(*) AS n_likes FROM le GROUP BY 1, 2)
"""

DANGLING_REFERENCES_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS ref_name, count(id) AS n_refs, count(id) FILTER (dangles) AS n_dangling,
           count(DISTINCT id) FILTER (dangles) AS n_missing_ids
    FROM (
        SELECT id, id NOT IN (SELECT {target} FROM {target.split(".")[0]}) AS dangles
        FROM (SELECT {column} AS id FROM {column.split(".")[0]}))
    """ for target, columns in FOREIGN_KEYS.items() for column in columns)

DELIVERY_LEDGER_SQL = f"""
{_EVENT_CTES},
arrivals AS (SELECT event_type, floor(epoch(arrived_at))::BIGINT AS arrived_ts FROM every_event),
spans AS (
    SELECT n AS delivery_no, low + length * n // 4 AS start, low + length * (n + 1) // 4 AS stop
    FROM range(4) parts(n), (SELECT min(arrived_ts) AS low, max(arrived_ts) + 1 - low AS length FROM arrivals))
SELECT delivery_no, event_type, count(*) AS n_events, min(arrived_ts) AS first_arrived_ts,
       max(arrived_ts) AS last_arrived_ts, 0::BIGINT AS n_overdue, stop AS complete_before_ts
FROM arrivals JOIN spans ON arrived_ts >= start AND arrived_ts < stop GROUP BY delivery_no, event_type, stop
"""
