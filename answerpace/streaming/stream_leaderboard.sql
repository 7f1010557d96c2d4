SELECT user_id, display_name, count(*) AS answer_count,
       sum(latency_ms)::DOUBLE / count(*) / 1000 AS answer_speed
FROM pair_records JOIN user_names USING (user_id)
WHERE latency_ms >= 5000
GROUP BY ALL
