-- The five result kinds as message texts and log lines.
WITH arrival AS (
    SELECT "partition", "offset",
           max(epoch_ms("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset") AS arrival_ms
    FROM activity_records),
counter AS (
    SELECT e.user_id,
           row_number() OVER (PARTITION BY e.user_id ORDER BY a.arrival_ms, e."partition", e."offset") AS n
    FROM events e JOIN arrival a ON a."partition" = e."partition" AND a."offset" = e."offset"),
win AS (
    SELECT user_id, ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS s, count(*) AS n FROM events GROUP BY 1, 2),
alert AS (
    SELECT user_id, count(*) AS n
    FROM events, range(6) AS r(i) WHERE event_type = 'click'
    GROUP BY user_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 - i * 5000 HAVING count(*) > 10),
timeout AS (
    SELECT user_id, ts_ms + 30000 AS t
    FROM (SELECT user_id, ts_ms,
                 lead(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, "partition", "offset") AS next_ms
          FROM events)
    WHERE next_ms IS NULL OR next_ms - ts_ms > 30000),
messages AS (
    SELECT 'counter' AS kind, 'User: ' || user_id || ', Event Count: ' || n AS message,
           'Counter Output: ' AS prefix FROM counter
    UNION ALL
    SELECT 'window', 'User: ' || user_id || ', Count: ' || n || ', Window: ' || s || ' - ' || (s + 60000),
           'Window Result: ' FROM win
    UNION ALL
    SELECT 'alert', 'User ' || user_id || ' has clicked ' || n || ' times in the last 30 seconds.', 'Alert: '
    FROM alert
    UNION ALL
    SELECT 'received', 'Received event for user:' || user_id || ' at timestamp: ' || ts_ms, '' FROM events
    UNION ALL
    SELECT 'timeout', 'Session timed out for user:' || user_id || ' at timestamp: ' || t, '' FROM timeout)
SELECT kind, message, prefix || message AS line FROM messages
