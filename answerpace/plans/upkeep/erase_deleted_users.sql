SELECT id AS user_id, make_timestamp(epoch_us(changed_at)) AS closed_at,
       (SELECT count(*) FROM users WHERE users.id = last.id) AS user_rows_removed,
       (SELECT count(*) FROM posts WHERE posts.owner_user_id = last.id) AS post_rows_detached
FROM (SELECT * FROM user_changes
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1) AS last
WHERE op = 'delete'
