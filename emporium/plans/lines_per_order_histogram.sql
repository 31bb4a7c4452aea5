SELECT line_count, COUNT(*) AS orders, COUNT(*) * line_count AS lines
FROM (
    SELECT o.id, CAST(COALESCE(c.n, 0) AS BIGINT) AS line_count
    FROM merged_orders o
    LEFT JOIN (SELECT order_id, COUNT(*) AS n FROM merged_order_items GROUP BY order_id) c ON c.order_id = o.id
)
GROUP BY line_count
