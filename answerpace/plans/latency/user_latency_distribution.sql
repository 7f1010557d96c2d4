SELECT user_id, n AS answer_count, ms[1] / 1000 AS min_seconds,
       (ms[(n + 1) // 2] + ms[n // 2 + 1]) / 2 / 1000 AS median_seconds,
       (ms[p90] + (ms[least(p90 + 1, n)] - ms[p90]) * ((n - 1) * 90 % 100 / 100)) / 1000
           AS p90_seconds,
       ms[n] / 1000 AS max_seconds,
       list_sum(ms[n // 10 + 1 : n - n // 10]) / (n - 2 * (n // 10)) / 1000 AS trimmed_mean,
       list_stddev_samp(ms) / 1000 AS stddev_seconds
FROM (SELECT user_id, list_sort(list(latency_ms)) AS ms, count(*) AS n, (n - 1) * 9 // 10 + 1 AS p90
      FROM pairs GROUP BY user_id)
