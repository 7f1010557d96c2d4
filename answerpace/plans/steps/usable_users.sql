SELECT user_id, display_name FROM user_names
