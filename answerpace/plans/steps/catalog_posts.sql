SELECT id, post_type_id, accepted_answer_id, creation_date, owner_user_id FROM posts
