WITH flagged AS (
    SELECT 'customers' AS table_name, COALESCE((id IS NULL OR email IS NULL OR name IS NULL OR created_at IS NULL OR updated_at IS NULL
        OR length(id) > 36 OR length(email) > 255 OR length(name) > 255 OR length(country) > 100 OR length(city) > 100), FALSE) AS bad
    FROM customers
    UNION ALL SELECT 'customer_updates', COALESCE((id IS NULL OR email IS NULL OR name IS NULL OR created_at IS NULL OR updated_at IS NULL
        OR length(id) > 36 OR length(email) > 255 OR length(name) > 255 OR length(country) > 100 OR length(city) > 100), FALSE)
    FROM customer_updates
    UNION ALL SELECT 'products', COALESCE((id IS NULL OR name IS NULL OR category IS NULL OR price IS NULL OR created_at IS NULL
        OR updated_at IS NULL OR length(id) > 36 OR length(name) > 255 OR length(category) > 100), FALSE)
    FROM products
    UNION ALL SELECT 'product_updates', COALESCE((id IS NULL OR name IS NULL OR category IS NULL OR price IS NULL OR created_at IS NULL
        OR updated_at IS NULL OR length(id) > 36 OR length(name) > 255 OR length(category) > 100), FALSE)
    FROM product_updates
    UNION ALL SELECT 'customer_orders', COALESCE((id IS NULL OR status IS NULL OR total_amount IS NULL OR created_at IS NULL
        OR updated_at IS NULL OR length(id) > 36 OR length(customer_id) > 36 OR length(status) > 50), FALSE)
    FROM customer_orders
    UNION ALL SELECT 'order_updates', COALESCE((id IS NULL OR status IS NULL OR total_amount IS NULL OR created_at IS NULL
        OR updated_at IS NULL OR length(id) > 36 OR length(customer_id) > 36 OR length(status) > 50), FALSE)
    FROM order_updates
    UNION ALL SELECT 'order_items', COALESCE((id IS NULL OR quantity IS NULL OR price_at_purchase IS NULL OR updated_at IS NULL
        OR length(id) > 36 OR length(order_id) > 36 OR length(product_id) > 36), FALSE)
    FROM order_items
)
SELECT table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT bad) AS rows_passed,
       COUNT(*) FILTER (WHERE bad) AS rows_quarantined
FROM flagged GROUP BY table_name
