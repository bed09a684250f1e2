SELECT day, count(transaction_id) AS purchase_count, count(order_id) AS order_count,
       100 * abs(purchase_count - order_count) / nullif(order_count, 0) AS divergence_pct,
       100 * abs(purchase_count - order_count) > 2 * order_count AS alert,
       if(alert, NULL, purchase_count) AS published_conversions,
       if(alert, NULL, ifnull(sum(ga4_revenue), 0))::BIGINT AS published_revenue
FROM (SELECT event_timestamp_utc::DATE AS day, transaction_id, ga4_revenue FROM purchases
      UNION ALL BY NAME
      SELECT (created_at_utc AT TIME ZONE 'UTC')::DATE AS day, order_id FROM ledger_orders
      WHERE order_id IS NOT NULL)
GROUP BY day
