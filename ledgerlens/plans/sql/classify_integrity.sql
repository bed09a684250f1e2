SELECT transaction_id AS ga4_transaction_id, order_id AS shopify_order_id,
       event_timestamp_utc AS ga4_event_timestamp_utc,
       created_at_utc AT TIME ZONE 'UTC' AS shopify_timestamp, ga4_revenue,
       total_price AS shopify_revenue, revenue_delta, financial_status, has_ga4_match, join_bucket,
       session_source, session_medium, utm_source, utm_medium, utm_campaign, integrity_status
FROM reconciled
