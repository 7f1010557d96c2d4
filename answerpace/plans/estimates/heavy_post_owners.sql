SELECT owner_user_id AS user_id, count(*) AS post_count
FROM posts WHERE owner_user_id IS NOT NULL
GROUP BY owner_user_id
HAVING count(*) * 500 >= (SELECT count(owner_user_id) FROM posts)
