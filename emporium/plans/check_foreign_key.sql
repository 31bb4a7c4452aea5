WITH dangling AS (
    SELECT 'raw_orders' AS child_table, 'customer_id' AS child_column, 'raw_customers' AS parent_table,
           (SELECT COUNT(*) FROM merged_orders o WHERE o.customer_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM merged_customers c WHERE c.id = o.customer_id)) AS violations
    UNION ALL SELECT 'raw_order_items', 'order_id', 'raw_orders',
           (SELECT COUNT(*) FROM merged_order_items i WHERE i.order_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM merged_orders o WHERE o.id = i.order_id))
    UNION ALL SELECT 'raw_order_items', 'product_id', 'raw_products',
           (SELECT COUNT(*) FROM merged_order_items i WHERE i.product_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM merged_products p WHERE p.id = i.product_id))
)
SELECT child_table, child_column, parent_table, violations, violations = 0 AS passed FROM dangling
