SELECT min_seconds, user_id, count(*) AS answer_count,
       sum(latency_ms)::DOUBLE / count(*) / 1000 AS answer_speed,
       rank() OVER (PARTITION BY min_seconds ORDER BY answer_speed) AS speed_rank
FROM all_pairs
JOIN (SELECT unnest([0, 5, 60, 300, 3600]) AS min_seconds) ON latency_ms >= min_seconds * 1000
GROUP BY min_seconds, user_id
