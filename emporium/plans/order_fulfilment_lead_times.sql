SELECT status, COUNT(*) AS orders, AVG(h) AS mean_hours, MIN(h) AS min_hours, MAX(h) AS max_hours
FROM (
    SELECT status, CAST(date_diff('microsecond', created_at, updated_at) AS DOUBLE) / 3.6e9 AS h
    FROM merged_orders
    WHERE status IN ('delivered', 'cancelled') AND updated_at > created_at
)
GROUP BY status
