SELECT answer_speed AS key, concat_ws(chr(1), field_name, user_id, printed) AS value
FROM printed_speeds JOIN user_names USING (user_id)
