SELECT transaction_id AS ga4_transaction_id, order_id AS shopify_order_id, join_bucket
FROM reconciled
