SELECT date_trunc('month', answered_at)::DATE AS month, user_id,
       count(*) AS answer_count, sum(latency_ms)::BIGINT AS total_latency_ms
FROM pairs
GROUP BY ALL
