SELECT id, change_id, make_timestamp(epoch_us(changed_at)) AS changed_at, op = 'delete' AS deleted,
       if(deleted, NULL, post_type_id) AS post_type_id,
       if(deleted, NULL, accepted_answer_id) AS accepted_answer_id,
       if(deleted, NULL, creation_date) AS creation_date,
       if(deleted, NULL, owner_user_id) AS owner_user_id
FROM last_post_changes
