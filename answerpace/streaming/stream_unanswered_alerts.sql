SELECT question_id, make_timestamp(seen_us) AS seen_at, make_timestamp(due_us) AS due_at
FROM (SELECT id AS question_id, min(epoch_us(loaded_at)) AS seen_us, seen_us + 86400000000 AS due_us
      FROM posts WHERE post_type_id = 1 AND id IS NOT NULL GROUP BY id)
WHERE due_us < (SELECT max(epoch_us(loaded_at)) FROM posts)
  AND NOT EXISTS (SELECT * FROM posts
                  WHERE post_type_id = 2 AND parent_id = question_id
                    AND epoch_us(loaded_at) <= due_us)
