WITH monthly AS (
    SELECT date_trunc('month', answered_at)::DATE AS month, user_id, count(*) AS answer_count,
           sum(latency_ms)::DOUBLE / count(*) / 1000 AS answer_speed
    FROM pairs GROUP BY ALL
),
positions AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY answer_speed, user_id)::INT AS position
    FROM monthly
)
SELECT this.month, this.position, this.user_id, this.answer_count, this.answer_speed,
       earlier.position AS previous_position
FROM positions this
LEFT JOIN positions earlier
    ON earlier.user_id = this.user_id AND earlier.month + INTERVAL 1 MONTH = this.month
WHERE this.position <= 10
