-- Sessions per day that visit home, product, cart and checkout in this order, by the earliest event for each step.
WITH marked AS (
    SELECT *, ts_ms - lag(ts_ms) OVER u > 30000 AS apart FROM events
    WINDOW u AS (PARTITION BY user_id ORDER BY ts_ms, "partition", "offset")),
numbered AS (
    SELECT *, count(*) FILTER (WHERE apart) OVER u AS session, row_number() OVER u AS place FROM marked
    WINDOW u AS (PARTITION BY user_id ORDER BY ts_ms, "partition", "offset" ROWS UNBOUNDED PRECEDING)),
s0 AS (SELECT user_id, session, min(ts_ms) AS start_ms FROM numbered GROUP BY ALL),
s1 AS (SELECT user_id, session, min(place) AS at FROM numbered WHERE page_id = 'home' GROUP BY ALL),
s2 AS (SELECT user_id, session, min(place) AS at FROM numbered JOIN s1 USING (user_id, session)
       WHERE page_id = 'product' AND place > s1.at GROUP BY ALL),
s3 AS (SELECT user_id, session, min(place) AS at FROM numbered JOIN s2 USING (user_id, session)
       WHERE page_id = 'cart' AND place > s2.at GROUP BY ALL),
s4 AS (SELECT user_id, session, min(place) AS at FROM numbered JOIN s3 USING (user_id, session)
       WHERE page_id = 'checkout' AND place > s3.at GROUP BY ALL),
reached AS (
    SELECT s0.*, CASE WHEN s4.at IS NOT NULL THEN 4 WHEN s3.at IS NOT NULL THEN 3 WHEN s2.at IS NOT NULL THEN 2
                      WHEN s1.at IS NOT NULL THEN 1 ELSE 0 END AS steps
    FROM s0 LEFT JOIN s1 USING (user_id, session) LEFT JOIN s2 USING (user_id, session)
    LEFT JOIN s3 USING (user_id, session) LEFT JOIN s4 USING (user_id, session))
SELECT CASE WHEN start_ms BETWEEN -62135596800000 AND 253402300799999
            THEN DATE '1970-01-01' + CAST(floor(start_ms / 86400000) AS INTEGER) END AS day,
       step, page, count(*) FILTER (WHERE steps >= step) AS session_count,
       count(DISTINCT user_id) FILTER (WHERE steps >= step) AS user_count
FROM reached, (VALUES (1, 'home'), (2, 'product'), (3, 'cart'), (4, 'checkout')) AS f(step, page)
GROUP BY ALL
