-- Events, clicks and users per hour and page, per hour, per page and in total.
WITH hourly AS (SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS hour_start_ms, * FROM events)
SELECT CASE grouping(hour_start_ms, page_id) WHEN 0 THEN 'hour_page' WHEN 1 THEN 'hour' WHEN 2 THEN 'page' ELSE 'total' END AS level,
       hour_start_ms, page_id, count(*) AS event_count,
       count(*) FILTER (WHERE event_type = 'click') AS click_count, count(DISTINCT user_id) AS user_count
FROM hourly GROUP BY CUBE (hour_start_ms, page_id)
