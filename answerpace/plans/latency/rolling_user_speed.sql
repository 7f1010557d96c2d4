SELECT DISTINCT user_id, day,
       count(*) OVER recent AS recent_count,
       (sum(latency_ms) OVER recent)::DOUBLE / count(*) OVER recent / 1000 AS recent_speed,
       count(*) OVER career AS career_count,
       (sum(latency_ms) OVER career)::DOUBLE / count(*) OVER career / 1000 AS career_speed
FROM (SELECT user_id, answered_at::DATE AS day, latency_ms FROM pairs)
WINDOW career AS (PARTITION BY user_id ORDER BY day),
       recent AS (career RANGE INTERVAL 89 DAYS PRECEDING)
