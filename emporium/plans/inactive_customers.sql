SELECT c.customer_id, c.email, c.name, c.country, c.city, c.created_at,
       date_diff('day', c.created_at, TIMESTAMP '2026-01-08 00:00:00') AS days_since_signup
FROM dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM fct_orders o WHERE o.customer_id = c.customer_id)
