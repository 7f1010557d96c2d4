SELECT user_id, display_name, sum(latency_ms)::DOUBLE / count(*) / 1000 AS answer_speed
FROM dump_pairs JOIN (SELECT DISTINCT user_id, display_name FROM user_records) USING (user_id)
WHERE from_question AND answered.ms - asked.ms >= 5000
GROUP BY ALL
