SELECT order_id, total_price, financial_status, created_at_utc AT TIME ZONE 'UTC' AS created_at_utc,
       has_ga4_match
FROM ledger_orders
