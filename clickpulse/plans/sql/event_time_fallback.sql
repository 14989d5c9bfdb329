-- Each record's event time, or 0 when the payload does not bind.
SELECT r."partition", r."offset", coalesce(e.ts_ms, 0) AS ts_ms, e.ts_ms IS NOT NULL AS from_payload
FROM activity_records r LEFT JOIN events e ON e."partition" = r."partition" AND e."offset" = r."offset"
