WITH versions AS (
    SELECT DISTINCT * FROM (SELECT * FROM products UNION ALL SELECT * FROM product_updates)
), listed AS (
    SELECT id AS product_id, price AS list_price, updated_at AS since,
           row_number() OVER (PARTITION BY id ORDER BY updated_at, name, category NULLS FIRST, price, created_at) AS version
    FROM versions
), placed AS (
    SELECT id AS order_id, max(created_at) AS ordered_at FROM merged_orders GROUP BY id
), lines AS (
    SELECT row_number() OVER () AS line, i.*, ordered_at FROM order_items i LEFT JOIN placed USING (order_id)
), priced AS (
    SELECT line, max_by(list_price, version) AS list_price
    FROM lines JOIN listed ON listed.product_id = lines.product_id AND since <= ordered_at
    GROUP BY line
)
SELECT id AS order_item_id, product_id, ordered_at, price_at_purchase, list_price,
       price_at_purchase - list_price AS price_gap, (price_at_purchase - list_price) * quantity AS amount_gap
FROM lines LEFT JOIN priced USING (line)
