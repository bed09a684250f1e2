SELECT transaction_id, ga4_revenue, event_date, event_timestamp_utc, session_source, session_medium,
       utm_source, utm_medium, utm_campaign
FROM flat_intraday
WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
