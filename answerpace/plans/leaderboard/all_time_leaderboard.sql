SELECT user_id, display_name,
       count(*) FILTER (origin = 'current') AS current_count,
       count(*) FILTER (origin = 'archived') AS archived_count,
       sum(latency_ms)::DOUBLE / count(*) / 1000 AS answer_speed
FROM (SELECT 'current' AS origin, user_id, latency_ms FROM pairs
      UNION ALL
      SELECT 'archived', user_id, latency_ms FROM pair_records WHERE latency_ms >= 5000)
JOIN user_names USING (user_id)
GROUP BY ALL
