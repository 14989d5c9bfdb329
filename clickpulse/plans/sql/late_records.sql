-- Events whose minute window had closed (end at most max seen - 5 s) when they arrived.
WITH arrival AS (
    SELECT "partition", "offset",
           max(epoch_ms("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset") AS arrival_ms
    FROM activity_records),
seen AS (
    SELECT e."partition", e."offset", e.user_id, e.ts_ms,
           max(e.ts_ms) OVER (ORDER BY a.arrival_ms, e."partition", e."offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ms
    FROM events e JOIN arrival a ON a."partition" = e."partition" AND a."offset" = e."offset")
SELECT "partition", "offset", user_id, ts_ms, max_seen_ms FROM seen
WHERE ts_ms - ((ts_ms % 60000) + 60000) % 60000 + 60000 <= max_seen_ms - 5000
