SELECT question_id, asked_at, answer_id, user_id, answered_at FROM all_pairs
