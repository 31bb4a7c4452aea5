WITH versions AS (
    SELECT DISTINCT * FROM (SELECT * FROM products UNION ALL SELECT * FROM product_updates)
),
ordered AS (
    SELECT id, price, updated_at,
           row_number() OVER w AS seq,
           lag(price) OVER w AS previous_price
    FROM versions
    WINDOW w AS (PARTITION BY id ORDER BY updated_at ASC NULLS FIRST, name ASC NULLS FIRST, category ASC NULLS FIRST,
                 price ASC NULLS FIRST, created_at ASC NULLS FIRST)
),
starts AS (
    SELECT * FROM ordered WHERE seq = 1 OR previous_price IS DISTINCT FROM price
)
SELECT id AS product_id,
       CAST(row_number() OVER p AS INTEGER) AS period_no,
       price,
       updated_at AS valid_from,
       lead(updated_at) OVER p AS valid_to
FROM starts
WINDOW p AS (PARTITION BY id ORDER BY seq)
