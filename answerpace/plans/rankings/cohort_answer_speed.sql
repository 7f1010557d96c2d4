WITH members AS (
    SELECT id AS user_id, year(min(TRY_CAST(creation_date AS TIMESTAMP)))::INT AS cohort_year,
           count(*) OVER (PARTITION BY cohort_year) AS cohort_size
    FROM users
    WHERE id IS NOT NULL
      AND creation_date SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{1,3}'
    GROUP BY id
    HAVING cohort_year IS NOT NULL
)
SELECT cohort_year, (year(answered_at) - cohort_year)::INT AS tenure, cohort_size,
       count(DISTINCT user_id) AS user_count, count(*) AS pair_count,
       avg(latency_ms) / 1000 AS mean_seconds
FROM pairs JOIN members USING (user_id)
GROUP BY ALL
