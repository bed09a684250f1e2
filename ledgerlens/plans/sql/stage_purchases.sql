SELECT transaction_id, ga4_revenue, event_date, event_timestamp_utc, session_source, session_medium,
       utm_source, utm_medium, utm_campaign
FROM purchases
WHERE event_date BETWEEN '20210101' AND '20210131'
