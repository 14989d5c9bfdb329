-- Running counts of the events at or past the counter group's resume points.
WITH arrival AS (
    SELECT "partition", "offset",
           max(epoch_ms("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset") AS arrival_ms
    FROM activity_records),
counted AS (
    SELECT e."partition", e."offset", e.user_id,
           row_number() OVER (PARTITION BY e.user_id ORDER BY a.arrival_ms, e."partition", e."offset") AS event_count
    FROM events e JOIN arrival a ON a."partition" = e."partition" AND a."offset" = e."offset"),
parts AS (SELECT topic, "partition", min("offset") AS earliest FROM activity_records GROUP BY 1, 2),
ranked AS (
    SELECT topic, "partition", committed_offset,
           row_number() OVER (PARTITION BY topic, "partition" ORDER BY commit_time DESC, committed_offset DESC) AS rn
    FROM offset_commits WHERE group_id = 'counter-app'),
starts AS (
    SELECT p."partition",
           CASE WHEN c.committed_offset >= 0 THEN c.committed_offset ELSE p.earliest END AS start_offset
    FROM parts p
    JOIN (SELECT DISTINCT topic FROM offset_commits WHERE group_id = 'counter-app') g ON g.topic = p.topic
    LEFT JOIN ranked c ON c.rn = 1 AND c.topic = p.topic AND c."partition" = p."partition")
SELECT c."partition", c."offset", c.user_id, c.event_count
FROM counted c JOIN starts s ON s."partition" = c."partition" WHERE c."offset" >= s.start_offset
