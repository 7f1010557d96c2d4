SELECT row_number() OVER (ORDER BY answer_speed, user_id, name) AS position,
       printf('(%s,(%d,%s))', printed, user_id, name) AS line
FROM printed_speeds
JOIN (SELECT user_id, regexp_replace(coalesce(display_name, 'null'), '[\r\n]', ' ', 'g') AS name
      FROM user_names) USING (user_id)
