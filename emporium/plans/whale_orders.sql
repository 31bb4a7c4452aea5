SELECT o.order_id, o.customer_id, o.status, o.total_amount, t.line_count, t.units, t.line_total
FROM fct_orders o
JOIN (
    SELECT order_id, COUNT(*) AS line_count, CAST(SUM(quantity) AS BIGINT) AS units,
           CAST(SUM(total_item_amount) AS DECIMAL(30,2)) AS line_total
    FROM fct_order_items GROUP BY order_id HAVING COUNT(*) >= 20
) t ON o.order_id = t.order_id
