-- Minute windows over topic and uploaded events, with each source's count.
SELECT user_id, ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS window_start_ms,
       ts_ms - ((ts_ms % 60000) + 60000) % 60000 + 60000 AS window_end_ms,
       count(*) FILTER (WHERE src = 'topic') AS topic_count,
       count(*) FILTER (WHERE src = 'upload') AS upload_count, count(*) AS event_count
FROM (SELECT user_id, ts_ms, 'topic' AS src FROM events
      UNION ALL SELECT user_id, ts_ms, 'upload' AS src FROM upload_events)
GROUP BY 1, 2, 3
