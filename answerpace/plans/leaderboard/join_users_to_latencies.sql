SELECT user_id, display_name, question_id, answer_id, latency_ms
FROM pairs JOIN users ON users.id = user_id
