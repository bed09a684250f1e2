SELECT transaction_id, event_timestamp_utc, ga4_revenue, session_source, utm_source
FROM reconciled
WHERE mode = 'FM-05'
