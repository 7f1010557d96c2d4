SELECT question_id, answer_id, user_id, latency_ms,
       make_timestamp(greatest(question_loaded_us, answer_loaded_us)) AS matched_at
FROM pairs
WHERE abs(question_loaded_us - answer_loaded_us) <= 720 * 3600 * 1000000::BIGINT
