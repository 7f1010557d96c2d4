SELECT user_id AS id, display_name FROM user_records WHERE user_id <> 0
