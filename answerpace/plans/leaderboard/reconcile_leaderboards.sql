SELECT user_id, display_name, left_speed, right_speed,
       CASE WHEN right_speed IS NULL THEN 'left_only'
            WHEN left_speed IS NULL THEN 'right_only'
            WHEN abs(left_speed - right_speed) <= 1e-6 THEN 'match'
            ELSE 'differs' END AS status
FROM (SELECT user_id, answer_speed AS left_speed FROM user_speeds)
FULL JOIN (SELECT user_id, sum(whole_seconds * 1000)::DOUBLE / count(*) / 1000 AS right_speed
           FROM all_pairs WHERE whole_seconds >= 5 GROUP BY user_id) USING (user_id)
JOIN user_names USING (user_id)
