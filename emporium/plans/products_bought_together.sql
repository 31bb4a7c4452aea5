WITH bought AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE order_id IS NOT NULL AND product_id IN (SELECT id FROM merged_products)
), sold AS (
  SELECT product_id, count(*) AS orders FROM bought GROUP BY product_id
), shared AS (
  SELECT x.product_id, y.product_id AS other_product_id, count(*) AS orders_together
  FROM bought x JOIN bought y ON x.order_id = y.order_id AND x.product_id <> y.product_id
  GROUP BY ALL
), compared AS (
  SELECT shared.*, orders_together / (s.orders + o.orders - orders_together)::DOUBLE AS similarity
  FROM shared JOIN sold s ON s.product_id = shared.product_id JOIN sold o ON o.product_id = other_product_id
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, similarity DESC, other_product_id) AS rank,
       other_product_id, orders_together, similarity
FROM compared
QUALIFY rank <= 5
