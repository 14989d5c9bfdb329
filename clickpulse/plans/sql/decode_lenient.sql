-- Accepted topic events.
SELECT "partition", "offset", user_id, event_id, event_type, page_id, ts_ms, event_time FROM events
