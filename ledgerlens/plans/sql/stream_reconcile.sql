SELECT transaction_id AS ga4_transaction_id, order_id AS shopify_order_id,
       event_timestamp_utc AS ga4_event_timestamp_utc,
       created_at_utc AT TIME ZONE 'UTC' AS shopify_timestamp, ga4_revenue,
       total_price AS shopify_revenue,
       ifnull(total_price, 0)::DECIMAL(38, 2) - ifnull(ga4_revenue, 0) AS revenue_delta,
       CASE WHEN transaction_id IS NULL
                THEN if(order_id IS NULL, 'Verified Match', 'FM-01: Tracker Suppressed — Shopify Only')
            WHEN financial_status IN ('voided', 'refunded', 'cancelled')
                THEN 'FM-03: Phantom Purchase — Voided/Refunded'
            ELSE if(order_id IS NULL, 'FM-05: Sensor Ghost — GA4 Only', 'Verified Match')
       END AS integrity_status
FROM purchases FULL JOIN ledger_orders
     ON transaction_id = order_id AND abs(epoch_us(created_at_utc) - event_timestamp) < 301000000
