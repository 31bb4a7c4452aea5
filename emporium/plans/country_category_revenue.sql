SELECT c.country, p.category,
       CAST(SUM(oi.total_item_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(oi.quantity) AS BIGINT) AS units,
       COUNT(DISTINCT oi.order_id) AS orders,
       COUNT(DISTINCT o.customer_id) AS buyers
FROM fct_order_items oi
JOIN fct_orders o ON oi.order_id = o.order_id
JOIN dim_customers c ON o.customer_id = c.customer_id
JOIN dim_products p ON oi.product_id = p.product_id
GROUP BY c.country, p.category
