SELECT period, count(*) AS pair_count, count(DISTINCT user_id) AS user_count,
       avg(latency_ms) / 1000 AS mean_seconds, median(latency_ms) / 1000 AS median_seconds
FROM (SELECT unnest([strftime(asked_at, '%Y-%m'), strftime(asked_at, '%Y'), 'all']) AS period, *
      FROM pairs)
GROUP BY period
