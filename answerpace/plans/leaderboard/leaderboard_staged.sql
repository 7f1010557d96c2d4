SELECT row_number() OVER (ORDER BY answer_speed, user_id, field_name) AS position,
       user_id, field_name AS display_name, answer_speed
FROM staged_speeds JOIN user_records USING (user_id)
