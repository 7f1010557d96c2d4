SELECT id AS question_id, accepted_answer_id, epoch_ms(ms) AS asked_at
FROM timed_posts WHERE post_type_id = 1 AND accepted_answer_id IS NOT NULL AND ms IS NOT NULL
