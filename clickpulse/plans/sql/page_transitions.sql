-- Steps between pages within sessions; null is the outside of a session.
WITH ordered AS (
    SELECT *, lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, "partition", "offset") AS prev_ms FROM events),
sess AS (
    SELECT *, count(*) FILTER (WHERE prev_ms IS NULL OR ts_ms - prev_ms > 30000)
              OVER (PARTITION BY user_id ORDER BY ts_ms, "partition", "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM ordered),
paged AS (
    SELECT user_id, page_id, lag(page_id) OVER w AS before, lead(page_id) OVER w AS after
    FROM sess WHERE page_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id, session_no ORDER BY ts_ms, "partition", "offset")),
steps AS (
    SELECT user_id, before AS from_page, page_id AS to_page FROM paged WHERE before IS DISTINCT FROM page_id
    UNION ALL
    SELECT user_id, page_id, NULL FROM paged WHERE after IS NULL)
SELECT from_page, to_page, count(*) AS step_count, count(DISTINCT user_id) AS user_count FROM steps GROUP BY 1, 2
