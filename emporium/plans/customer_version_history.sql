WITH versions AS (
    SELECT DISTINCT * FROM (SELECT * FROM customers UNION ALL SELECT * FROM customer_updates)
)
SELECT id,
       CAST(row_number() OVER w AS INTEGER) AS version_no,
       email, name, country, city, created_at,
       updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to,
       row_number() OVER w = COUNT(*) OVER (PARTITION BY id) AS is_current
FROM versions
WINDOW w AS (PARTITION BY id ORDER BY updated_at ASC NULLS FIRST, email ASC NULLS FIRST, name ASC NULLS FIRST,
             country ASC NULLS FIRST, city ASC NULLS FIRST, created_at ASC NULLS FIRST)
