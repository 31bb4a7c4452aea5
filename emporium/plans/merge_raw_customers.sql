SELECT * FROM merged_customers
