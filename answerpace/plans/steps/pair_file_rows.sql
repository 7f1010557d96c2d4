SELECT answer_id, epoch_ms(asked_ms) AS asked_at, epoch_ms(answered_ms) AS answered_at, user_id
FROM pair_records
