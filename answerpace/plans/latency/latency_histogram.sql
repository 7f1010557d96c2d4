WITH buckets AS (
    SELECT bucket::INT AS bucket, 5 * (1::BIGINT << bucket) AS lower_seconds
    FROM range(48) AS doubling(bucket)
    WHERE lower_seconds * 1000 <= (SELECT max(latency_ms) FROM pairs)
)
SELECT bucket, lower_seconds, count(latency_ms) AS pair_count,
       sum(count(latency_ms)) OVER (ORDER BY bucket) / (SELECT count(*) FROM pairs)
           AS cumulative_share,
       coalesce(sum(latency_ms), 0) / (SELECT sum(latency_ms) FROM pairs) AS time_share
FROM buckets
LEFT JOIN pairs ON latency_ms >= lower_seconds * 1000 AND latency_ms < lower_seconds * 2000
GROUP BY bucket, lower_seconds
