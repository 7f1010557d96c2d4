SELECT user_id, count(*) AS answer_count, exp(avg(ln(latency_ms / 1000))) AS typical_speed,
       exp((sum(ln(latency_ms / 1000)) + 5 * (SELECT avg(ln(latency_ms / 1000)) FROM pairs))
           / (count(*) + 5)) AS smoothed_speed
FROM pairs
GROUP BY user_id
