-- Topic events without resends, and events of files that are not uploaded again.
WITH sends AS (
    SELECT "partition", "offset",
           row_number() OVER (PARTITION BY "partition", "timestamp", value ORDER BY "offset") AS send
    FROM activity_records),
files AS (
    SELECT file_name, min(file_time) AS file_time, list({'n': line_no, 'v': value} ORDER BY line_no) AS lines
    FROM upload_lines GROUP BY file_name),
uploads AS (
    SELECT file_name, row_number() OVER (PARTITION BY lines ORDER BY file_time, file_name) AS upload FROM files)
SELECT 'topic' AS source, "partition", "offset", NULL AS file_name, NULL AS line_no,
       user_id, event_id, event_type, page_id, ts_ms
FROM events JOIN sends USING ("partition", "offset") WHERE send = 1
UNION ALL
SELECT 'upload', NULL, NULL, file_name, line_no, user_id, event_id, event_type, page_id, ts_ms
FROM upload_events JOIN uploads USING (file_name) WHERE upload = 1
