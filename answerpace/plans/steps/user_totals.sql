SELECT user_id, answer_count, total_latency_ms FROM user_speeds
