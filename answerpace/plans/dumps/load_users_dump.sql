SELECT DISTINCT user_id AS id, display_name,
       TRY_CAST(value['Reputation'].number AS INT) AS reputation,
       epoch_ms(value['CreationDate'].ms) AS creation_date,
       value['Location'].text AS location, value['AboutMe'].text AS about_me
FROM user_records WHERE user_id IS NOT NULL
