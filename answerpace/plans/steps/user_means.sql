SELECT user_id, answer_count, total_latency_ms, answer_speed FROM user_speeds
