SELECT 'question' AS kind, id AS question_id, accepted_answer_id AS answer_id, NULL AS user_id,
       epoch_ms(ms) AS created_at
FROM timed_posts WHERE post_type_id = 1 AND accepted_answer_id IS NOT NULL AND ms IS NOT NULL
UNION ALL
SELECT 'answer', NULL, id, owner_user_id, epoch_ms(ms)
FROM timed_posts
WHERE post_type_id = 2 AND id IS NOT NULL AND owner_user_id IS NOT NULL AND ms IS NOT NULL
