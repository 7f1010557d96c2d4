SELECT user_id, display_name, sum(latency_ms)::DOUBLE / count(*) / 1000 AS answer_speed
FROM pairs JOIN user_names USING (user_id)
GROUP BY ALL
