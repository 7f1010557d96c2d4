SELECT line_id, value['Id'].text AS id_text, coalesce(user_id, 0) AS id FROM user_records
