WITH checked AS (SELECT * FROM posts WHERE id IS NOT NULL),
acceptances AS (
    SELECT p.id AS post_id,
           CASE WHEN count(t.id) = 0 THEN 'accepted_missing'
                WHEN count(*) FILTER (t.post_type_id = 2) = 0 THEN 'accepted_not_answer'
                WHEN count(*) FILTER (t.post_type_id = 2 AND t.parent_id = p.id) = 0
                     THEN 'accepted_elsewhere' END AS problem,
           p.accepted_answer_id AS target_id
    FROM checked p LEFT JOIN checked t ON t.id = p.accepted_answer_id
    GROUP BY p.id, p.accepted_answer_id
)
SELECT DISTINCT *
FROM (SELECT * FROM acceptances WHERE problem IS NOT NULL
      UNION ALL
      SELECT id, 'accepted_by_non_question', accepted_answer_id FROM checked
      WHERE post_type_id IS DISTINCT FROM 1
      UNION ALL
      SELECT id, 'parent_missing', parent_id FROM checked
      WHERE parent_id NOT IN (SELECT id FROM checked WHERE post_type_id = 1)
      UNION ALL
      SELECT id, 'owner_missing', owner_user_id FROM checked
      WHERE owner_user_id NOT IN (SELECT user_id FROM user_names))
WHERE target_id IS NOT NULL
