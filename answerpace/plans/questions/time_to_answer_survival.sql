WITH durations AS (
    SELECT (coalesce(min(a.ms), (SELECT max(ms) FROM timed_posts)) - asked_ms) // 3600000 AS hours,
           count(a.ms) > 0 AS is_answered
    FROM asked_questions
    LEFT JOIN timed_posts a ON a.post_type_id = 2 AND a.parent_id = question_id AND a.ms >= asked_ms
    GROUP BY question_id, asked_ms
),
steps AS (
    SELECT hours, (SELECT count(*) FROM durations later WHERE later.hours >= this.hours) AS at_risk,
           count(*) AS answered
    FROM durations this WHERE is_answered GROUP BY hours
)
SELECT *, product(1 - answered / at_risk) OVER (ORDER BY hours) AS survival FROM steps
