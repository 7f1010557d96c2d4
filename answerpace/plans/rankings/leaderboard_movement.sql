WITH new_speeds AS (
    SELECT a.value['OwnerUserId'].number AS user_id,
           sum(a.value['CreationDate'].ms - q.value['CreationDate'].ms)::DOUBLE / count(*) / 1000
               AS answer_speed
    FROM post_records q
    JOIN post_records a ON a.value['Id'].number = q.value['AcceptedAnswerId'].number
    WHERE q.value['PostTypeId'].number = 1 AND a.value['PostTypeId'].number = 2
      AND user_id IS NOT NULL AND a.value['CreationDate'].ms - q.value['CreationDate'].ms >= 5000
    GROUP BY user_id
)
SELECT user_id, old.answer_speed AS old_speed, new.answer_speed AS new_speed,
       old_rank, new_rank, old_rank - new_rank AS places_gained
FROM (SELECT *, rank() OVER (ORDER BY answer_speed) AS old_rank FROM user_speeds) AS old
FULL JOIN (SELECT *, rank() OVER (ORDER BY answer_speed) AS new_rank FROM new_speeds) AS new
    USING (user_id)
