-- Re-armed timers: the timer an event sets fires when it is its user's last arrival, or
-- when event time (largest time so far - 5 s - 1 ms) reaches it before the user's next event.
WITH arrival AS (
    SELECT "partition", "offset",
           max(epoch_ms("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset") AS arrival_ms
    FROM activity_records),
seen AS (
    SELECT e.user_id, e.ts_ms, a.arrival_ms, e."partition", e."offset",
           max(e.ts_ms) OVER (ORDER BY a.arrival_ms, e."partition", e."offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ms
    FROM events e JOIN arrival a ON a."partition" = e."partition" AND a."offset" = e."offset"),
nxt AS (
    SELECT user_id, ts_ms,
           lead(max_seen_ms) OVER (PARTITION BY user_id ORDER BY arrival_ms, "partition", "offset") AS next_seen,
           lead(ts_ms) OVER (PARTITION BY user_id ORDER BY arrival_ms, "partition", "offset") AS next_ts
    FROM seen)
SELECT user_id, ts_ms + 30000 AS timeout_ms FROM nxt
WHERE next_ts IS NULL OR ts_ms + 30000 <= next_seen - 5000 - 1
