SELECT line_id, value['Id'].text AS id_text, display_name FROM user_records
