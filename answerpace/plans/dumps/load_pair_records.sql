SELECT line_id, field_count, answer_id,
       epoch_ms(asked_ms) AS asked_at, epoch_ms(answered_ms) AS answered_at, user_id,
       CASE WHEN field_count < 4 THEN 'short'
            WHEN answer_id IS NULL OR user_id IS NULL THEN 'bad_id'
            WHEN latency_ms IS NULL THEN 'bad_date'
            ELSE 'ok' END AS status
FROM pair_records
JOIN (SELECT line_id, coalesce(max(attribute::INT) FILTER (text <> ''), 0) AS field_count
      FROM texts WHERE dump = 'pairs' GROUP BY line_id) USING (line_id)
