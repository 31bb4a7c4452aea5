SELECT 'raw_customers' AS table_name, b.id, b.updated_at AS base_updated_at, u.updated_at AS batch_updated_at
FROM customers b JOIN customer_updates_latest u ON b.id = u.id WHERE u.updated_at < b.updated_at
UNION ALL
SELECT 'raw_products', b.id, b.updated_at, u.updated_at
FROM products b JOIN product_updates_latest u ON b.id = u.id WHERE u.updated_at < b.updated_at
UNION ALL
SELECT 'raw_orders', b.id, b.updated_at, u.updated_at
FROM customer_orders b JOIN order_updates_latest u ON b.id = u.id WHERE u.updated_at < b.updated_at
