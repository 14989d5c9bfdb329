-- The binding rules of an activity payload, over a relation payloads(k1, k2, text).
-- A payload binds when it starts with one flat JSON object (text after it is ignored)
-- whose names are among the five fields (none repeated in these tables), with scalar values and a
-- non-null userId; ts_ms is an integer timestamp, a decimal
-- one truncated toward zero, an integer in a string, or 0 when absent or null.
SELECT k1, k2, user_id, event_id, event_type, page_id, ts_ms, epoch_ms(ts_ms) AS event_time
FROM (
    SELECT *,
        CASE WHEN tts IS NULL OR tts = 'NULL' THEN 0::BIGINT
             WHEN tts IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ts_text AS BIGINT)
             WHEN tts = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(
                  regexp_extract(o, '[{,][ \t\r\n]*"timestamp"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)', 1)
                  AS DECIMAL(38, 9))) AS BIGINT)
             WHEN tts = 'VARCHAR' AND regexp_full_match(ts_text, '-?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT)
        END AS ts_ms
    FROM (
        SELECT k1, k2, o, ks,
               json_type(o, '$.userId') AS tu, json_type(o, '$.eventId') AS te,
               json_type(o, '$.eventType') AS tt, json_type(o, '$.pageId') AS tp,
               json_type(o, '$.timestamp') AS tts,
               json_extract_string(o, '$.userId') AS user_id, json_extract_string(o, '$.eventId') AS event_id,
               json_extract_string(o, '$.eventType') AS event_type, json_extract_string(o, '$.pageId') AS page_id,
               json_extract_string(o, '$.timestamp') AS ts_text
        FROM (
            SELECT k1, k2, o, CASE WHEN o <> '' AND json_valid(o) THEN json_keys(o) END AS ks
            FROM (
                SELECT k1, k2, regexp_extract(text, '^[ \t\r\n]*(\{([^{}"]|"([^"\\]|\\.)*")*\})', 1) AS o
                FROM payloads WHERE text IS NOT NULL)))
    WHERE ks IS NOT NULL)
WHERE len(ks) = len(list_distinct(ks))
  AND list_has_all(['userId', 'eventId', 'eventType', 'pageId', 'timestamp'], ks)
  AND coalesce(tu, 'NULL') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
  AND coalesce(te, 'NULL') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN', 'NULL')
  AND coalesce(tt, 'NULL') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN', 'NULL')
  AND coalesce(tp, 'NULL') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN', 'NULL')
  AND ts_ms IS NOT NULL
