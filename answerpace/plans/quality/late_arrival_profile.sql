SELECT month, count(*) AS row_count,
       count(*) FILTER (delay_ms > 60000) AS over_minute,
       count(*) FILTER (delay_ms > 3600000) AS over_hour,
       count(*) FILTER (delay_ms > 86400000) AS over_day,
       list_sort(list(delay_ms))[(count(*) * 99 + 99) // 100] AS p99_delay_ms,
       max(delay_ms) AS max_delay_ms
FROM (SELECT date_trunc('month', epoch_ms(ms))::DATE AS month,
             floor((epoch_us(loaded_at) - ms * 1000) / 1000)::BIGINT AS delay_ms
      FROM timed_posts WHERE ms IS NOT NULL AND loaded_at IS NOT NULL)
GROUP BY month
