SELECT window_start, window_start + INTERVAL 7 DAYS AS window_end, count(*) AS pair_count,
       avg(latency_ms) / 1000 AS mean_seconds, count(*) FILTER (latency_ms > 3600000) AS slow_count
FROM (SELECT (epoch_ms(answered_ms)::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start,
             latency_ms
      FROM pair_records WHERE user_id IS NOT NULL AND latency_ms >= 5000)
GROUP BY window_start
