SELECT transaction_id, count(*) AS purchase_rows,
       ifnull(sum(ga4_revenue), 0)::BIGINT AS tracked_revenue, reversed_revenue
FROM purchases
JOIN (SELECT order_id, ifnull(sum(total_price), 0) AS reversed_revenue
      FROM ledger_orders
      WHERE financial_status IN ('voided', 'refunded', 'cancelled')
      GROUP BY 1) ON order_id = transaction_id
ANTI JOIN (SELECT transaction_id FROM flat_events WHERE event_name = 'refund') USING (transaction_id)
WHERE transaction_id NOT IN ('', '(not set)')
GROUP BY transaction_id, reversed_revenue
