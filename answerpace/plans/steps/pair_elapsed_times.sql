SELECT question_id, answer_id, latency_ms AS exact_ms, whole_seconds * 1000 AS whole_second_ms
FROM all_pairs
