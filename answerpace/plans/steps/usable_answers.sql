SELECT id AS answer_id, owner_user_id AS user_id, epoch_ms(ms) AS answered_at
FROM timed_posts
WHERE post_type_id = 2 AND id IS NOT NULL AND owner_user_id IS NOT NULL AND ms IS NOT NULL
