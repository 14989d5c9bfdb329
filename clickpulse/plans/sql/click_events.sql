-- Accepted topic events of type exactly click.
SELECT "partition", "offset", user_id, event_id, event_type, page_id, ts_ms, event_time
FROM events WHERE event_type = 'click'
