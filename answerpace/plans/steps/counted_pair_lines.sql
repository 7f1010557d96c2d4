SELECT line_id, answer_id, user_id, latency_ms FROM pair_records WHERE latency_ms >= 5000
