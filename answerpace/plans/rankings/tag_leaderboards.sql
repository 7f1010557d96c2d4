SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY answer_speed, user_id)::INT AS position,
       user_id, answer_count, answer_speed
FROM (SELECT tag, user_id, count(*) AS answer_count,
             sum(latency_ms)::DOUBLE / count(*) / 1000 AS answer_speed
      FROM (SELECT unnest(tags) AS tag, user_id, latency_ms FROM pairs) GROUP BY ALL)
WHERE answer_count >= 3
QUALIFY position <= 10
