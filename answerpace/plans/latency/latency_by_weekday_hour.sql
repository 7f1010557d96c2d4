SELECT (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour, count(latency_ms) AS pair_count,
       avg(latency_ms) / 1000 AS mean_seconds,
       avg((latency_ms <= 3600000)::INT) AS within_hour_share
FROM range(168) AS week(slot)
LEFT JOIN pairs ON (isodow(asked_at) - 1) * 24 + hour(asked_at) = slot
GROUP BY slot
