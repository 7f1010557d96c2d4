SELECT answer_id, user_id, answered_at, latency_ms, change_id,
       CASE WHEN op <> 'delete' THEN display_name END AS display_name
FROM pairs
ASOF LEFT JOIN (SELECT *, make_timestamp(epoch_us(changed_at)) AS since FROM user_changes
                QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1)
    ON id = user_id AND answered_at >= since
