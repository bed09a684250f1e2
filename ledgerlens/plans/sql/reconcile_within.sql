SELECT transaction_id AS ga4_transaction_id, order_id AS shopify_order_id, event_timestamp_utc,
       created_at_utc AT TIME ZONE 'UTC' AS shopify_created_at_utc, ga4_revenue,
       total_price AS shopify_total_price,
       trunc((epoch_us(created_at_utc) - event_timestamp) / 1e6)::BIGINT AS lag_seconds,
       if(transaction_id IS NULL,
          if(order_id IS NULL, 'neither', 'shopify_only'),
          if(order_id IS NULL, 'ga4_only', 'both')) AS join_bucket
FROM purchases FULL JOIN ledger_orders
     ON transaction_id = order_id AND abs(epoch_us(created_at_utc) - event_timestamp) < 301000000
