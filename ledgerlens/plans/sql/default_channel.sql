SELECT transaction_id, ga4_revenue, source, medium, campaign FROM purchases
