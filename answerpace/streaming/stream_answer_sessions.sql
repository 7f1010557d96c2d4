WITH marked AS (
    SELECT *,
           coalesce(ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) > 1800000, true) AS opens
    FROM (SELECT DISTINCT id, owner_user_id AS user_id, ms FROM timed_posts
          WHERE post_type_id = 2 AND id IS NOT NULL AND user_id IS NOT NULL AND ms IS NOT NULL)
)
SELECT user_id, epoch_ms(min(ms)) AS first_at, epoch_ms(max(ms)) AS last_at,
       count(*) AS answer_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ms) AS sitting
      FROM marked)
GROUP BY user_id, sitting
