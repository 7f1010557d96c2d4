SELECT value['Id'].number AS id,
       TRY_CAST(value['PostTypeId'].number AS INT) AS post_type_id,
       value['AcceptedAnswerId'].number AS accepted_answer_id,
       value['ParentId'].number AS parent_id,
       epoch_ms(value['CreationDate'].ms) AS creation_date,
       value['OwnerUserId'].number AS owner_user_id,
       TRY_CAST(value['Score'].number AS INT) AS score,
       TRY_CAST(value['ViewCount'].number AS INT) AS view_count,
       value['Title'].text AS title, value['Tags'].text AS tags, value['Body'].text AS body
FROM post_records
