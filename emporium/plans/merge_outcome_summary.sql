SELECT 'raw_customers' AS table_name,
       (SELECT COUNT(*) FROM customer_updates) AS batch_rows,
       (SELECT COUNT(DISTINCT id) FROM customer_updates) AS batch_keys,
       (SELECT COUNT(*) FROM customer_updates_latest u WHERE NOT EXISTS (SELECT 1 FROM customers b WHERE b.id = u.id)) AS inserted,
       (SELECT COUNT(*) FROM customer_updates_latest u JOIN customers b ON b.id = u.id) AS replaced,
       (SELECT COUNT(*) FROM customer_updates_latest u JOIN customers b ON b.id = u.id
         WHERE u.email IS DISTINCT FROM b.email OR u.name IS DISTINCT FROM b.name OR u.country IS DISTINCT FROM b.country
            OR u.city IS DISTINCT FROM b.city OR u.created_at IS DISTINCT FROM b.created_at
            OR u.updated_at IS DISTINCT FROM b.updated_at) AS changed,
       (SELECT COUNT(*) FROM customers b WHERE NOT EXISTS (SELECT 1 FROM customer_updates u WHERE u.id = b.id)) AS kept,
       (SELECT COUNT(*) FROM merged_customers) AS final_rows
UNION ALL
SELECT 'raw_products',
       (SELECT COUNT(*) FROM product_updates),
       (SELECT COUNT(DISTINCT id) FROM product_updates),
       (SELECT COUNT(*) FROM product_updates_latest u WHERE NOT EXISTS (SELECT 1 FROM products b WHERE b.id = u.id)),
       (SELECT COUNT(*) FROM product_updates_latest u JOIN products b ON b.id = u.id),
       (SELECT COUNT(*) FROM product_updates_latest u JOIN products b ON b.id = u.id
         WHERE u.name IS DISTINCT FROM b.name OR u.category IS DISTINCT FROM b.category OR u.price IS DISTINCT FROM b.price
            OR u.created_at IS DISTINCT FROM b.created_at OR u.updated_at IS DISTINCT FROM b.updated_at),
       (SELECT COUNT(*) FROM products b WHERE NOT EXISTS (SELECT 1 FROM product_updates u WHERE u.id = b.id)),
       (SELECT COUNT(*) FROM merged_products)
UNION ALL
SELECT 'raw_orders',
       (SELECT COUNT(*) FROM order_updates),
       (SELECT COUNT(DISTINCT id) FROM order_updates),
       (SELECT COUNT(*) FROM order_updates_latest u WHERE NOT EXISTS (SELECT 1 FROM customer_orders b WHERE b.id = u.id)),
       (SELECT COUNT(*) FROM order_updates_latest u JOIN customer_orders b ON b.id = u.id),
       (SELECT COUNT(*) FROM order_updates_latest u JOIN customer_orders b ON b.id = u.id
         WHERE u.customer_id IS DISTINCT FROM b.customer_id OR u.status IS DISTINCT FROM b.status
            OR u.total_amount IS DISTINCT FROM b.total_amount OR u.created_at IS DISTINCT FROM b.created_at
            OR u.updated_at IS DISTINCT FROM b.updated_at),
       (SELECT COUNT(*) FROM customer_orders b WHERE NOT EXISTS (SELECT 1 FROM order_updates u WHERE u.id = b.id)),
       (SELECT COUNT(*) FROM merged_orders)
