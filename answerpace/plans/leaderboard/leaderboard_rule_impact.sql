WITH rules AS (
    SELECT unnest(['default', 'whole_seconds', 'any_post_may_accept', 'invalid_date_as_epoch',
                   'blank_date_as_epoch', 'drop_user_zero']) AS rule, *,
           coalesce(trim(creation_date), '') = '' AS is_blank
    FROM timed_posts
),
ruled_posts AS (
    SELECT * REPLACE (CASE WHEN rule = 'whole_seconds' THEN floor(ms / 1000)::BIGINT * 1000
                           WHEN ms IS NOT NULL THEN ms
                           WHEN rule = if(is_blank, 'blank', 'invalid') || '_date_as_epoch' THEN 0
                      END AS ms)
    FROM rules
),
boards AS (
    SELECT q.rule, a.owner_user_id AS user_id, count(*) AS pair_count,
           sum(a.ms - q.ms)::DOUBLE / count(*) / 1000 AS speed
    FROM ruled_posts q JOIN ruled_posts a ON a.rule = q.rule AND a.id = q.accepted_answer_id
    WHERE (q.post_type_id = 1 OR q.rule = 'any_post_may_accept') AND a.post_type_id = 2
      AND (user_id <> 0 OR user_id = 0 AND q.rule <> 'drop_user_zero') AND a.ms - q.ms >= 5000
    GROUP BY ALL
),
usual AS (
    SELECT unnest((SELECT list(DISTINCT rule) FROM rules)) AS rule, user_id, pair_count, speed
    FROM boards WHERE boards.rule = 'default'
)
SELECT rule,
       sum(coalesce(varied.pair_count, 0) - coalesce(usual.pair_count, 0))::BIGINT AS pairs_gained,
       count(*) FILTER (usual.speed IS NULL) AS users_entering,
       count(*) FILTER (varied.speed IS NULL) AS users_leaving,
       count(*) FILTER (abs(varied.speed - usual.speed) > 1e-6) AS users_shifted,
       max(abs(varied.speed - usual.speed)) AS max_shift_seconds
FROM boards varied FULL JOIN usual USING (rule, user_id)
WHERE rule <> 'default'
GROUP BY rule
