SELECT id, post_type_id, accepted_answer_id, parent_id, epoch_ms(ms) AS created_at,
       owner_user_id, score, count(*) OVER (PARTITION BY id) AS source_rows
FROM timed_posts
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY loaded_at DESC NULLS LAST, post_type_id DESC NULLS LAST,
             accepted_answer_id DESC NULLS LAST, parent_id DESC NULLS LAST, ms DESC NULLS LAST,
             owner_user_id DESC NULLS LAST, score DESC NULLS LAST) = 1
