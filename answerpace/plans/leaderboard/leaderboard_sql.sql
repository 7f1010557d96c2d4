SELECT user_id, display_name, sum(whole_seconds * 1000)::DOUBLE / count(*) / 1000 AS answer_speed
FROM all_pairs JOIN user_names USING (user_id)
WHERE whole_seconds >= 5
GROUP BY ALL
