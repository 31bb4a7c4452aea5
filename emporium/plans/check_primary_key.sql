WITH key_counts AS (
    SELECT 'customers' AS table_name, COUNT(*) FILTER (WHERE id IS NULL) AS null_keys, COUNT(id) - COUNT(DISTINCT id) AS surplus_keys FROM customers
    UNION ALL SELECT 'products', COUNT(*) FILTER (WHERE id IS NULL), COUNT(id) - COUNT(DISTINCT id) FROM products
    UNION ALL SELECT 'customer_orders', COUNT(*) FILTER (WHERE id IS NULL), COUNT(id) - COUNT(DISTINCT id) FROM customer_orders
    UNION ALL SELECT 'order_items', COUNT(*) FILTER (WHERE id IS NULL), COUNT(id) - COUNT(DISTINCT id) FROM order_items
    UNION ALL SELECT 'customer_updates', COUNT(*) FILTER (WHERE id IS NULL), COUNT(id) - COUNT(DISTINCT id) FROM customer_updates
    UNION ALL SELECT 'product_updates', COUNT(*) FILTER (WHERE id IS NULL), COUNT(id) - COUNT(DISTINCT id) FROM product_updates
    UNION ALL SELECT 'order_updates', COUNT(*) FILTER (WHERE id IS NULL), COUNT(id) - COUNT(DISTINCT id) FROM order_updates
)
SELECT table_name, null_keys, surplus_keys, null_keys + surplus_keys AS violations,
       null_keys + surplus_keys = 0 AS passed
FROM key_counts
