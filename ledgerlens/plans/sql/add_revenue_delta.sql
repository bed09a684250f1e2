SELECT transaction_id AS ga4_transaction_id, order_id AS shopify_order_id, ga4_revenue,
       total_price AS shopify_total_price, revenue_delta
FROM reconciled
