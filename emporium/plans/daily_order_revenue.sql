SELECT CAST(created_at AS DATE) AS order_date,
       COUNT(*) AS orders,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS gross_amount,
       COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE status = 'cancelled'), 0) AS DECIMAL(38,2)) AS cancelled_amount
FROM fct_orders
GROUP BY CAST(created_at AS DATE)
