SELECT row_number() OVER (ORDER BY answer_speed, user_id, field_name) AS position,
       concat_ws(chr(1), field_name, user_id, printed) AS line
FROM printed_speeds JOIN user_names USING (user_id)
