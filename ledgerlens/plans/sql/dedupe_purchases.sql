SELECT transaction_id, ga4_revenue, event_date, event_timestamp_utc, session_source, session_medium,
       utm_source, utm_medium, utm_campaign
FROM purchases
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY event_timestamp, ga4_revenue, event_date, session_source,
                                    session_medium, utm_source, utm_medium, utm_campaign) = 1
