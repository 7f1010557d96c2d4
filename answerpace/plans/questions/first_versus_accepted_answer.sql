WITH answers AS (
    SELECT parent_id AS question_id, id AS answer_id, min(ms) AS answered_ms
    FROM timed_posts WHERE post_type_id = 2 AND id IS NOT NULL AND ms IS NOT NULL GROUP BY ALL
),
acceptances AS (
    SELECT question_id, min(answered_ms) AS accepted_at_ms
    FROM answers JOIN timed_posts q ON q.id = question_id AND q.accepted_answer_id = answer_id
    WHERE q.post_type_id = 1 AND q.ms IS NOT NULL
    GROUP BY question_id
)
SELECT question_id, count(answer_id) AS answer_count, min(answered_ms) - asked_ms AS first_ms,
       accepted_at_ms - asked_ms AS accepted_ms,
       sum((answered_ms < accepted_at_ms)::INT)::BIGINT AS earlier_answers
FROM asked_questions LEFT JOIN answers USING (question_id) LEFT JOIN acceptances USING (question_id)
GROUP BY question_id, asked_ms, accepted_at_ms
