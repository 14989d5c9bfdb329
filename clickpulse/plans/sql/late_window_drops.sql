-- Per user and minute window with a late event: late and on-time counts.
WITH arrival AS (
    SELECT "partition", "offset",
           max(epoch_ms("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset") AS arrival_ms
    FROM activity_records),
seen AS (
    SELECT e.user_id, e.ts_ms - ((e.ts_ms % 60000) + 60000) % 60000 AS window_start_ms,
           max(e.ts_ms) OVER (ORDER BY a.arrival_ms, e."partition", e."offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ms
    FROM events e JOIN arrival a ON a."partition" = e."partition" AND a."offset" = e."offset")
SELECT user_id, window_start_ms, window_start_ms + 60000 AS window_end_ms,
       count(*) FILTER (WHERE window_start_ms + 60000 <= max_seen_ms - 5000) AS late_count,
       count(*) FILTER (WHERE max_seen_ms IS NULL OR window_start_ms + 60000 > max_seen_ms - 5000) AS on_time_count
FROM seen GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE window_start_ms + 60000 <= max_seen_ms - 5000) > 0
