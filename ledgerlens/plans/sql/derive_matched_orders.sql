SELECT * EXCLUDE (n) FROM matched_orders
