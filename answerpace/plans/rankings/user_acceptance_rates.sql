SELECT user_id,
       count(DISTINCT id) FILTER (post_type_id = 1) AS question_count,
       count(DISTINCT id) FILTER (post_type_id = 2) AS answer_count,
       count(DISTINCT id) FILTER (post_type_id = 2 AND is_accepted) AS accepted_count,
       accepted_count / nullif(answer_count, 0) AS acceptance_rate
FROM user_names
LEFT JOIN (SELECT *, id IN (SELECT accepted_answer_id FROM posts WHERE post_type_id = 1)
                  AS is_accepted
           FROM posts) ON owner_user_id = user_id
GROUP BY user_id
