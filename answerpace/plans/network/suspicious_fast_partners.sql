SELECT low_user_id, high_user_id,
       count(DISTINCT answer_id) FILTER (user_id = low_user_id) AS answers_by_low,
       count(DISTINCT answer_id) FILTER (user_id = high_user_id) AS answers_by_high,
       min(latency_ms) AS fastest_ms
FROM (SELECT *, least(asker_id, user_id) AS low_user_id, greatest(asker_id, user_id) AS high_user_id
      FROM all_pairs WHERE asker_id <> user_id AND latency_ms >= 0 AND latency_ms < 60000)
GROUP BY low_user_id, high_user_id
HAVING answers_by_low + answers_by_high >= 3
