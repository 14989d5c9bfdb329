-- Sliding windows with more than 10 clicks.
SELECT user_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 - i * 5000 AS window_start_ms,
       ts_ms - ((ts_ms % 5000) + 5000) % 5000 - i * 5000 + 30000 AS window_end_ms, count(*) AS click_count
FROM events, range(6) AS r(i) WHERE event_type = 'click' GROUP BY 1, 2, 3 HAVING count(*) > 10
