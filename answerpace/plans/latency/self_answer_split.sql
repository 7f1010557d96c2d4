SELECT user_id,
       count(*) FILTER (own) AS self_count, avg(latency_ms) FILTER (own) / 1000 AS self_speed,
       count(*) FILTER (NOT own) AS other_count,
       avg(latency_ms) FILTER (NOT own) / 1000 AS other_speed,
       avg(latency_ms) / 1000 AS answer_speed
FROM (SELECT *, asker_id IS NOT DISTINCT FROM user_id AS own FROM pairs)
GROUP BY user_id
