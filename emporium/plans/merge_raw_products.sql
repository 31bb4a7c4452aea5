SELECT * FROM merged_products
