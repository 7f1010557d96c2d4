SELECT 'Answer' AS record_type, id AS answer_id, owner_user_id AS user_id,
       epoch_ms(ms) AS answered_at, NULL AS display_name
FROM timed_posts
WHERE post_type_id = 2 AND id IS NOT NULL AND owner_user_id IS NOT NULL AND ms IS NOT NULL
UNION ALL
SELECT 'User', NULL, user_id, NULL, display_name FROM user_names
