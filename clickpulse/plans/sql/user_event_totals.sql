-- Accepted events per user.
SELECT user_id, count(*) AS event_count FROM events GROUP BY user_id
