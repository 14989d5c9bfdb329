-- Sessions open in each minute: their users, the most at one time, and the average over the minute.
WITH marked AS (
    SELECT user_id, ts_ms, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) > 30000 AS apart FROM events),
numbered AS (
    SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY user_id ORDER BY ts_ms) AS session FROM marked),
sessions AS (SELECT user_id, min(ts_ms) AS a, max(ts_ms) + 30000 AS b FROM numbered GROUP BY user_id, session),
opened AS (
    SELECT user_id, m * 60000 AS minute, greatest(a, m * 60000) AS a, least(b, m * 60000 + 60000) AS b
    FROM (SELECT *, unnest(range(CAST(floor(a / 60000) AS BIGINT), CAST(floor((b - 1) / 60000) AS BIGINT) + 1)) AS m FROM sessions)),
peaks AS (
    SELECT minute, max(n) AS peak FROM (
        SELECT x.minute, x.a, count(*) AS n FROM (SELECT DISTINCT minute, a FROM opened) x
        JOIN opened y ON y.minute = x.minute AND y.a <= x.a AND y.b > x.a GROUP BY ALL) GROUP BY minute)
SELECT minute, count(DISTINCT user_id), any_value(peak), CAST(sum(b - a) AS DOUBLE) / 60000
FROM opened JOIN peaks USING (minute) GROUP BY minute
