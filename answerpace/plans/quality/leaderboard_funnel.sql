WITH questions AS MATERIALIZED (
    SELECT row_number() OVER () AS question_row, * FROM timed_posts WHERE post_type_id = 1
),
reached AS (
    SELECT max(CASE WHEN q.accepted_answer_id IS NULL THEN 1
                    WHEN q.ms IS NULL THEN 2
                    WHEN a.id IS NULL THEN 3
                    WHEN a.post_type_id IS DISTINCT FROM 2 THEN 4
                    WHEN a.owner_user_id IS NULL THEN 5
                    WHEN a.ms IS NULL THEN 6
                    WHEN a.ms < q.ms THEN 7
                    WHEN a.ms - q.ms < 5000 THEN 8
                    WHEN a.owner_user_id NOT IN (SELECT user_id FROM user_names) THEN 9
                    ELSE 10 END) AS last_step
    FROM questions q LEFT JOIN timed_posts a ON a.id = q.accepted_answer_id
    GROUP BY question_row
)
SELECT step, outcome, count(last_step) AS question_count
FROM (VALUES (1, 'not_accepted'), (2, 'bad_question_date'), (3, 'answer_missing'),
             (4, 'not_an_answer'), (5, 'no_owner'), (6, 'bad_answer_date'), (7, 'answered_before'),
             (8, 'too_fast'), (9, 'unknown_user'), (10, 'counted')) AS steps(step, outcome)
LEFT JOIN reached ON last_step = step
GROUP BY ALL
