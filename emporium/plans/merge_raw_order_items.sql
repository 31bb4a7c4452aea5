SELECT * FROM merged_order_items
