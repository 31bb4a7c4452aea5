WITH versions AS (
    SELECT DISTINCT * FROM (SELECT * FROM customer_orders UNION ALL SELECT * FROM order_updates)
),
steps AS (
    SELECT id, lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS rn
    FROM versions
    WINDOW w AS (PARTITION BY id ORDER BY updated_at ASC NULLS FIRST, customer_id ASC NULLS FIRST,
                 status ASC NULLS FIRST, total_amount ASC NULLS FIRST, created_at ASC NULLS FIRST)
)
SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT id) AS orders
FROM steps WHERE rn > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
