SELECT line_id, value['Id'].text AS id_text, user_id AS id
FROM user_records WHERE user_id IS NOT NULL
