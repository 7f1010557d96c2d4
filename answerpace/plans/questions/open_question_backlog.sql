WITH lives AS (
    SELECT epoch_ms(min(q.ms))::DATE AS asked_on,
           CASE WHEN count(a.ms) > 0 THEN epoch_ms(greatest(min(q.ms), min(a.ms)))::DATE END
               AS settled_on
    FROM timed_posts q LEFT JOIN timed_posts a ON a.id = q.accepted_answer_id AND a.post_type_id = 2
    WHERE q.post_type_id = 1 AND q.id IS NOT NULL AND q.ms IS NOT NULL
    GROUP BY q.id
),
days AS (
    SELECT unnest(generate_series(min(asked_on), max(coalesce(settled_on, asked_on)),
                                  INTERVAL 1 DAY))::DATE AS day
    FROM lives
)
SELECT day, count(*) FILTER (asked_on = day) AS asked,
       count(*) FILTER (settled_on = day) AS settled,
       count(*) FILTER (settled_on IS NULL OR settled_on > day) AS still_open
FROM days JOIN lives ON asked_on <= day
GROUP BY day
