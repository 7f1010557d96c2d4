WITH source AS (
    SELECT value['Id'].number AS id,
           TRY_CAST(value['PostTypeId'].number AS INT) AS post_type_id,
           value['AcceptedAnswerId'].number AS accepted_answer_id,
           value['CreationDate'].text AS creation_date,
           value['OwnerUserId'].number AS owner_user_id
    FROM post_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
),
target AS (
    SELECT DISTINCT id, post_type_id, accepted_answer_id, creation_date, owner_user_id
    FROM posts WHERE id IS NOT NULL
)
SELECT *,
       CASE WHEN id NOT IN (SELECT id FROM target) THEN 'inserted'
            WHEN id IN (SELECT id FROM (FROM target EXCEPT FROM source)) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM source
UNION ALL
SELECT *, 'absent' FROM target WHERE id NOT IN (SELECT id FROM source)
