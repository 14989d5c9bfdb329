-- The smallest delay with few enough events whose window had ended that long before they arrived.
WITH sent AS (
    SELECT "partition", "offset", max(epoch_ms("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset") AS arrival_ms
    FROM activity_records),
seen AS (
    SELECT e.user_id, ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS start_ms,
           max(ts_ms) OVER (ORDER BY arrival_ms, e."partition", e."offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM events e JOIN sent USING ("partition", "offset")),
waits AS (SELECT user_id, start_ms, coalesce(m - start_ms - 60000, -1) AS wait FROM seen),
delays AS (SELECT 0 AS d UNION SELECT wait + 1 FROM waits WHERE wait >= 0),
ranked AS (
    SELECT d, (SELECT count(*) FROM waits) AS n,
           (SELECT count(*) FROM waits) - coalesce(below, 0) AS late
    FROM delays ASOF LEFT JOIN (SELECT wait, sum(count(*)) OVER (ORDER BY wait) AS below FROM waits GROUP BY wait) w ON delays.d > w.wait),
chosen AS (
    SELECT keep, min(d) AS d FROM ranked, (VALUES (950), (970), (980), (990), (995), (1000)) AS k(keep)
    WHERE late * 1000 <= n * (1000 - keep) GROUP BY keep),
windows AS (
    SELECT keep, d, user_id, start_ms, count(*) FILTER (WHERE wait >= d) AS late, count(*) AS n FROM waits, chosen GROUP BY ALL)
SELECT keep, d, CAST(sum(late) AS BIGINT), count(*) FILTER (WHERE late > 0), count(*) FILTER (WHERE late = n)
FROM windows GROUP BY keep, d
