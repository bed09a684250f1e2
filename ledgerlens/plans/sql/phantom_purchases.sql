SELECT transaction_id, event_timestamp_utc, ga4_revenue, utm_source, utm_medium, utm_campaign,
       total_price, financial_status, created_at_utc AT TIME ZONE 'UTC' AS created_at_utc
FROM reconciled
WHERE mode = 'FM-03'
