SELECT answer_id,
       regexp_replace(coalesce(asked.text, ''), '[\t\x01\r\n]', ' ', 'g') AS question_date,
       regexp_replace(coalesce(answered.text, ''), '[\t\x01\r\n]', ' ', 'g') AS answer_date,
       user_id
FROM dump_pairs
WHERE from_question
