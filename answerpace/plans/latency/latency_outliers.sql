SELECT user_id, question_id, answer_id, latency_ms,
       median_ms / 1000 AS median_seconds, answer_speed,
       (total_latency_ms - latency_ms) / (answer_count - 1) / 1000 AS speed_without
FROM (SELECT *, median(latency_ms) OVER (PARTITION BY user_id) AS median_ms FROM pairs)
JOIN user_speeds USING (user_id)
WHERE answer_count >= 5 AND latency_ms > 20 * median_ms
