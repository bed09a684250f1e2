SELECT * FROM planted_orders
