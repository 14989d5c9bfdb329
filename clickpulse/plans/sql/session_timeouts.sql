-- A session ends at an event whose user's next event is more than 30 s later, or none.
SELECT user_id, ts_ms + 30000 AS timeout_ms
FROM (SELECT user_id, ts_ms,
             lead(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, "partition", "offset") AS next_ms
      FROM events)
WHERE next_ms IS NULL OR next_ms - ts_ms > 30000
