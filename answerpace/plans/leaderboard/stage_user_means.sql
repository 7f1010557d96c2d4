SELECT user_id, field_name AS display_name, answer_speed
FROM (SELECT user_id, sum(lenient_ms)::DOUBLE / count(*) / 1000 AS answer_speed
      FROM pair_records WHERE lenient_ms >= 5000 GROUP BY user_id)
JOIN user_records USING (user_id)
