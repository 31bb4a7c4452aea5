SELECT status,
       COUNT(*) AS orders,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_amount,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS order_share
FROM fct_orders
GROUP BY status
