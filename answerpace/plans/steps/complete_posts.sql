SELECT id, post_type_id, accepted_answer_id, creation_date, owner_user_id
FROM posts WHERE id IS NOT NULL AND creation_date IS NOT NULL AND owner_user_id IS NOT NULL
