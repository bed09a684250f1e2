SELECT transaction_id, event_timestamp_utc, ga4_revenue, session_source,
       utm_source, utm_medium, utm_campaign
FROM purchases
WHERE NOT tagged
