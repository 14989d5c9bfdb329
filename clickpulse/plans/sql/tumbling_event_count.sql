-- Events per user in one-minute windows; starts round down, also before 1970.
SELECT user_id, ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS window_start_ms,
       ts_ms - ((ts_ms % 60000) + 60000) % 60000 + 60000 AS window_end_ms, count(*) AS event_count
FROM events GROUP BY 1, 2, 3
