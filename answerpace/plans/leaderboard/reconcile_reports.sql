SELECT user_id, staged.answer_speed AS staged_speed, single.answer_speed AS single_speed,
       CASE WHEN single_speed IS NULL THEN 'staged_only'
            WHEN staged_speed IS NULL THEN 'single_only'
            WHEN abs(staged_speed - single_speed) <= 1e-6 THEN 'match'
            ELSE 'differs' END AS status
FROM staged_speeds staged FULL JOIN single_file_speeds single USING (user_id)
WHERE user_id IN (SELECT user_id FROM user_records)
