-- Sessions per day, by seconds and by events, in buckets that double in width.
WITH ordered AS (
    SELECT *, lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, "partition", "offset") AS prev_ms FROM events),
sess AS (
    SELECT *, count(*) FILTER (WHERE prev_ms IS NULL OR ts_ms - prev_ms > 30000)
              OVER (PARTITION BY user_id ORDER BY ts_ms, "partition", "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM ordered),
lengths AS (
    SELECT epoch_ms(min(ts_ms))::DATE AS day, (max(ts_ms) - min(ts_ms)) // 1000 AS duration_s, count(*) AS event_count
    FROM sess GROUP BY user_id, session_no),
long AS (
    SELECT day, 'duration_s' AS measure, duration_s AS v FROM lengths
    UNION ALL SELECT day, 'event_count', event_count FROM lengths),
buckets AS (SELECT 0::BIGINT AS lo, 0::BIGINT AS hi UNION ALL SELECT 1::BIGINT << k, (2::BIGINT << k) - 1 FROM range(60) AS r(k))
SELECT day, measure, lo AS bucket_from, hi AS bucket_to, count(*) AS session_count
FROM long JOIN buckets ON v BETWEEN lo AND hi GROUP BY ALL
