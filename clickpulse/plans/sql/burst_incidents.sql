-- Overlapping windows with more than 10 clicks merged per user, with the clicks in their span.
WITH alerts AS (
    SELECT user_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 - i * 5000 AS s, count(*) AS clicks
    FROM events, range(6) AS r(i) WHERE event_type = 'click' GROUP BY 1, 2 HAVING count(*) > 10),
marked AS (SELECT *, s - lag(s) OVER (PARTITION BY user_id ORDER BY s) < 30000 AS joined FROM alerts),
numbered AS (
    SELECT *, count(*) FILTER (WHERE joined IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY s) AS incident FROM marked),
spans AS (
    SELECT user_id, min(s) AS incident_start_ms, max(s) + 30000 AS incident_end_ms, count(*) AS alert_windows,
           max(clicks) AS peak_click_count
    FROM numbered GROUP BY user_id, incident)
SELECT i.*, count(*) AS click_count
FROM spans i JOIN events e ON e.user_id = i.user_id AND e.event_type = 'click'
                          AND e.ts_ms >= i.incident_start_ms AND e.ts_ms < i.incident_end_ms
GROUP BY ALL
