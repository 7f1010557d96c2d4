WITH marked AS (
    SELECT *,
           op <> 'delete' AND (lag(op, 1, 'delete') OVER log = 'delete'
                               OR display_name IS DISTINCT FROM lag(display_name) OVER log)
               AS starts
    FROM (SELECT DISTINCT * FROM user_changes)
    WINDOW log AS (PARTITION BY id ORDER BY change_id)
)
SELECT id AS user_id, (count(*) FILTER (starts) OVER log)::INT AS version, display_name,
       make_timestamp(epoch_us(changed_at)) AS valid_from,
       make_timestamp(epoch_us(lead(changed_at) OVER log)) AS valid_to
FROM marked
WHERE starts OR op = 'delete'
WINDOW log AS (PARTITION BY id ORDER BY change_id)
QUALIFY starts
