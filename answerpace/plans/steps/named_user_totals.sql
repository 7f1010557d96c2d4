SELECT user_id, answer_count, total_latency_ms, display_name
FROM user_speeds JOIN user_names USING (user_id)
