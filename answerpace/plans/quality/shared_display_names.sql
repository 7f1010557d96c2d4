SELECT name_key, count(*) AS user_count,
       first(user_id ORDER BY answer_speed, user_id) AS fastest_user_id,
       min(answer_speed) AS fastest_speed, max(answer_speed) AS slowest_speed
FROM (SELECT DISTINCT user_id, lower(trim(display_name, ' ')) AS name_key FROM user_names)
JOIN user_speeds USING (user_id)
WHERE name_key <> ''
GROUP BY name_key
HAVING count(*) > 1
