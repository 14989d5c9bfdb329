-- An acknowledgement per event plus the session timeouts.
SELECT user_id, 'received' AS kind, ts_ms FROM events
UNION ALL
SELECT user_id, 'timeout' AS kind, ts_ms + 30000 AS ts_ms
FROM (SELECT user_id, ts_ms,
             lead(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, "partition", "offset") AS next_ms
      FROM events)
WHERE next_ms IS NULL OR next_ms - ts_ms > 30000
