SELECT *, version_count > 1 AS conflicting
FROM (SELECT 'posts' AS table_name, id, count(*) AS row_count,
             count(DISTINCT row(post_type_id, accepted_answer_id, creation_date, owner_user_id))
                 AS version_count
      FROM posts GROUP BY id
      UNION ALL
      SELECT 'users', id, count(*), count(DISTINCT row(display_name)) FROM users GROUP BY id)
WHERE id IS NOT NULL AND row_count > 1
