SELECT id, post_type_id, accepted_answer_id, parent_id, creation_date, owner_user_id, score,
       change_id AS last_change_id
FROM last_post_changes WHERE op <> 'delete'
UNION ALL
SELECT id, post_type_id, accepted_answer_id, parent_id, creation_date, owner_user_id, score, NULL
FROM posts ANTI JOIN last_post_changes USING (id)
