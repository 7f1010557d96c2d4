SELECT epoch_ms(ms)::DATE AS day,
       count(*) FILTER (post_type_id = 1) AS question_count,
       count(*) FILTER (post_type_id = 2) AS answer_count
FROM (SELECT DISTINCT id, post_type_id, ms FROM timed_posts
      WHERE post_type_id IN (1, 2) AND id IS NOT NULL
        AND epoch_us(loaded_at) <= (ms + 86400000) * 1000)
GROUP BY day
