SELECT 'Post' AS record_type, user_id, lenient_ms AS latency_ms, NULL AS display_name
FROM pair_records WHERE user_id IS NOT NULL AND lenient_ms >= 5000
UNION ALL
SELECT 'User', user_id, NULL, display_name FROM user_records WHERE user_id IS NOT NULL
