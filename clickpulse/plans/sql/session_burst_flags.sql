-- Per session: first time, timeout, event and click counts, and burst-alert windows.
WITH ordered AS (
    SELECT user_id, ts_ms, event_type, "partition", "offset",
           lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, "partition", "offset") AS prev_ms
    FROM events),
sess AS (
    SELECT *, max(CASE WHEN prev_ms IS NULL OR ts_ms - prev_ms > 30000 THEN ts_ms END)
              OVER (PARTITION BY user_id ORDER BY ts_ms, "partition", "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start_ms
    FROM ordered),
windows AS (
    SELECT user_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 - i * 5000 AS s, max(session_start_ms) AS session_start_ms
    FROM sess, range(6) AS r(i) WHERE event_type = 'click' GROUP BY 1, 2 HAVING count(*) > 10),
alerts AS (SELECT user_id, session_start_ms, count(*) AS alert_windows FROM windows GROUP BY 1, 2)
SELECT s.user_id, s.session_start_ms, max(s.ts_ms) + 30000 AS timeout_ms, count(*) AS event_count,
       count(*) FILTER (WHERE s.event_type = 'click') AS click_count,
       coalesce(any_value(a.alert_windows), 0) AS alert_windows
FROM sess s LEFT JOIN alerts a ON a.user_id = s.user_id AND a.session_start_ms = s.session_start_ms
GROUP BY s.user_id, s.session_start_ms
