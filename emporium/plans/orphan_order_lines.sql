SELECT * FROM (
    SELECT i.id AS order_item_id, i.order_id, i.product_id,
           (i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM merged_orders o WHERE o.id = i.order_id)) AS missing_order,
           (i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM merged_products p WHERE p.id = i.product_id)) AS missing_product
    FROM order_items i
) WHERE missing_order OR missing_product
