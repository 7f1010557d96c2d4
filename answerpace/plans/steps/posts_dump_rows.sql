SELECT value['Id'].number AS id,
       TRY_CAST(value['PostTypeId'].number AS INT) AS post_type_id,
       value['AcceptedAnswerId'].number AS accepted_answer_id,
       epoch_ms(value['CreationDate'].ms) AS creation_date,
       value['OwnerUserId'].number AS owner_user_id
FROM post_records
