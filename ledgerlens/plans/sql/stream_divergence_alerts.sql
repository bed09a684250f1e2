SELECT time_bucket(INTERVAL 15 MINUTE, moment) - quarters * INTERVAL 15 MINUTE AS window_start,
       count(transaction_id) AS purchase_count, count(order_id) AS order_count,
       100 * abs(purchase_count - order_count) > 2 * order_count AS alert
FROM (SELECT event_timestamp_utc AS moment, transaction_id FROM purchases
      UNION ALL BY NAME
      SELECT created_at_utc AT TIME ZONE 'UTC' AS moment, order_id FROM ledger_orders
      WHERE order_id IS NOT NULL AND created_at_utc IS NOT NULL), range(4) steps(quarters)
GROUP BY 1
