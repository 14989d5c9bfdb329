-- Records each commit left unread, of those that had arrived by then.
WITH arrived AS (
    SELECT topic, "partition", "offset",
           max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS arrival
    FROM activity_records),
made AS (
    SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset
    FROM offset_commits SEMI JOIN activity_records USING (topic, "partition"))
SELECT m.group_id, m."partition", m.commit_time, m.committed_offset, count(a."offset") AS unread_records,
       floor((epoch_us(m.commit_time) - epoch_us(arg_min(a.arrival, a."offset"))) / 1000)::BIGINT AS oldest_unread_ms
FROM made m LEFT JOIN arrived a ON a.topic = m.topic AND a."partition" = m."partition"
                               AND a."offset" >= m.committed_offset AND a.arrival <= m.commit_time
GROUP BY m.group_id, m.topic, m."partition", m.commit_time, m.committed_offset
