SELECT owner_user_id AS user_id, id AS answer_id, creation_date AS answer_date
FROM posts WHERE post_type_id = 2
