SELECT user_id, display_name, answer_speed
FROM user_speeds JOIN user_names USING (user_id)
ORDER BY answer_speed, user_id, display_name NULLS FIRST
