SELECT status, COUNT(*) AS orders FROM fct_orders GROUP BY status
