SELECT user_id || chr(9) || field_name || chr(1) || printed AS line
FROM printed_speeds JOIN user_names USING (user_id)
