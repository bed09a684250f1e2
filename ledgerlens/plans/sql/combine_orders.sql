SELECT * FROM planted_orders
UNION ALL
SELECT order_id, total_price, financial_status, created_at_utc AT TIME ZONE 'UTC', has_ga4_match
FROM ledger_orders
