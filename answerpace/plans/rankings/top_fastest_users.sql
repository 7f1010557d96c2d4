SELECT row_number() OVER (ORDER BY answer_speed, user_id)::INT AS position,
       user_id, display_name, answer_count, answer_speed
FROM user_speeds
JOIN (SELECT user_id, min(display_name) AS display_name FROM user_names GROUP BY ALL)
    USING (user_id)
WHERE answer_count >= 5
QUALIFY position <= 100
