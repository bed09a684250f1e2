SELECT window_seconds, count(gap) AS pairs,
       (SELECT count(*) FROM purchases) - count(DISTINCT purchase_no) AS unmatched_purchases,
       (SELECT count(order_id) FROM ledger_orders) - count(DISTINCT order_no) AS unmatched_orders
FROM (VALUES (30), (60), (300), (900), (3600), (21600)) widths(window_seconds)
LEFT JOIN (SELECT purchase_no, order_no, abs(epoch_us(created_at_utc) - event_timestamp) // 1000000 AS gap
           FROM (SELECT *, row_number() OVER () AS purchase_no FROM purchases)
           JOIN (SELECT *, row_number() OVER () AS order_no FROM ledger_orders) ON transaction_id = order_id)
     ON gap <= window_seconds
GROUP BY 1
