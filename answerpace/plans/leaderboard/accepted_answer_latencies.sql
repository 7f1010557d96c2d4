SELECT question_id, answer_id, user_id, asked_at, answered_at, latency_ms, whole_seconds,
       latency_ms >= 5000 AS counted
FROM all_pairs
