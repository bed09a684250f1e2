-- The ledger with each order's latest valid message in place of its rows.
SELECT order_id, total_price, financial_status, created_at_utc,
       if(order_id IN (SELECT order_id FROM ledger_orders), 'updated', 'inserted') AS outcome
FROM latest_updates
UNION ALL
SELECT order_id, total_price, financial_status, created_at_utc AT TIME ZONE 'UTC', 'kept'
FROM ledger_orders ANTI JOIN latest_updates USING (order_id)
