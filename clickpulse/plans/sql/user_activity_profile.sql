-- Per user: totals, clicks, time span, sessions and burst alerts.
WITH sessions AS (
    SELECT user_id, count(*) AS session_count
    FROM (SELECT user_id, ts_ms,
                 lead(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, "partition", "offset") AS next_ms
          FROM events)
    WHERE next_ms IS NULL OR next_ms - ts_ms > 30000 GROUP BY user_id),
alerts AS (
    SELECT user_id, count(*) AS alert_count
    FROM (SELECT user_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 - i * 5000 AS s
          FROM events, range(6) AS r(i) WHERE event_type = 'click' GROUP BY 1, 2 HAVING count(*) > 10)
    GROUP BY user_id)
SELECT e.user_id, count(*) AS event_count, count(*) FILTER (WHERE e.event_type = 'click') AS click_count,
       min(e.ts_ms) AS first_ts_ms, max(e.ts_ms) AS last_ts_ms,
       coalesce(any_value(s.session_count), 0) AS session_count, coalesce(any_value(a.alert_count), 0) AS alert_count
FROM events e LEFT JOIN sessions s ON s.user_id = e.user_id LEFT JOIN alerts a ON a.user_id = e.user_id
GROUP BY e.user_id
