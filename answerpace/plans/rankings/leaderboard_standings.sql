SELECT user_id, answer_speed, rank() OVER by_speed AS speed_rank,
       (1 + 10 * (rank() OVER by_speed - 1) // count(*) OVER ())::INT AS decile,
       (rank() OVER (ORDER BY answer_speed DESC) - 1) / count(*) OVER () AS share_slower,
       max(answer_speed) OVER (by_speed RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
           AS next_faster_speed
FROM user_speeds SEMI JOIN user_names USING (user_id)
WINDOW by_speed AS (ORDER BY answer_speed)
