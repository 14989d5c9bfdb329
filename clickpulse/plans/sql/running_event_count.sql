-- Running count per user in arrival order: a record arrives at the largest send time of
-- its partition up to its offset, ties broken by partition and offset.
WITH arrival AS (
    SELECT "partition", "offset",
           max(epoch_ms("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset") AS arrival_ms
    FROM activity_records)
SELECT e."partition", e."offset", e.user_id,
       row_number() OVER (PARTITION BY e.user_id ORDER BY a.arrival_ms, e."partition", e."offset") AS event_count
FROM events e JOIN arrival a ON a."partition" = e."partition" AND a."offset" = e."offset"
