SELECT transaction_id, ga4_revenue, event_date, event_timestamp_utc, utm_source, 'daily' AS origin
FROM purchases
UNION ALL
SELECT transaction_id, ga4_revenue, event_date, event_timestamp_utc, utm_source, 'intraday'
FROM flat_intraday
WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
  AND event_date NOT IN (SELECT event_date FROM web_events)
