SELECT row_number() OVER (ORDER BY answer_speed, user_id, display_name) AS position, *
FROM (SELECT user_id,
             regexp_replace(coalesce(display_name, 'null'), '[\r\n]', ' ', 'g') AS display_name,
             answer_speed
      FROM single_file_speeds JOIN user_records USING (user_id))
