-- Every event with the number and the peak of its user's burst-alert windows that hold it.
WITH alerts AS (
    SELECT user_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 - i * 5000 AS s, count(*) AS clicks
    FROM events, range(6) AS r(i) WHERE event_type = 'click' GROUP BY 1, 2 HAVING count(*) > 10)
SELECT "partition", "offset", e.user_id, event_id, event_type, page_id, ts_ms, count(s) > 0, count(s), max(clicks)
FROM events e LEFT JOIN alerts a ON a.user_id = e.user_id AND e.ts_ms >= s AND e.ts_ms < s + 30000
GROUP BY ALL
