SELECT answer_speed AS sort_key, field_name AS display_name, user_id, answer_speed
FROM user_speeds JOIN user_names USING (user_id)
