-- Shared definitions of the warehouse relations over the source extracts,
-- written for DuckDB with the extracts registered as views under their names.
-- Change batches are reduced to the latest version per id (ties: greatest
-- remaining columns, nulls lowest) and replace base rows by id.
customer_updates_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
            email DESC NULLS LAST, name DESC NULLS LAST, country DESC NULLS LAST,
            city DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
        FROM customer_updates) WHERE rn = 1
),
product_updates_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
            name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST,
            created_at DESC NULLS LAST) AS rn
        FROM product_updates) WHERE rn = 1
),
order_updates_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
            customer_id DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST,
            created_at DESC NULLS LAST) AS rn
        FROM order_updates) WHERE rn = 1
),
merged_customers AS (
    SELECT * FROM customers b WHERE NOT EXISTS (SELECT 1 FROM customer_updates_latest u WHERE u.id = b.id)
    UNION ALL SELECT * FROM customer_updates_latest
),
merged_products AS (
    SELECT * FROM products b WHERE NOT EXISTS (SELECT 1 FROM product_updates_latest u WHERE u.id = b.id)
    UNION ALL SELECT * FROM product_updates_latest
),
merged_orders AS (
    SELECT * FROM customer_orders b WHERE NOT EXISTS (SELECT 1 FROM order_updates_latest u WHERE u.id = b.id)
    UNION ALL SELECT * FROM order_updates_latest
),
merged_order_items AS (
    SELECT id, order_id, product_id, CAST(quantity AS BIGINT) AS quantity, price_at_purchase, updated_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
            order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
            price_at_purchase DESC NULLS LAST) AS rn
        FROM order_items) WHERE rn = 1
),
dim_customers AS (
    SELECT id AS customer_id, email, name, country, city, created_at, updated_at FROM merged_customers
),
dim_products AS (
    SELECT id AS product_id, name, category, price AS current_price, created_at, updated_at FROM merged_products
),
fct_orders AS (
    SELECT id AS order_id, customer_id, status, total_amount, created_at, updated_at FROM merged_orders
),
fct_order_items AS (
    SELECT id AS order_item_id, order_id, product_id, quantity, price_at_purchase,
           CAST(quantity * price_at_purchase AS DECIMAL(20,2)) AS total_item_amount, updated_at
    FROM merged_order_items
)
