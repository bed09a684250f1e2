SELECT order_id, count(hit_id) AS server_hits,
       min(received_at) AT TIME ZONE 'UTC' AS first_received_at,
       CASE WHEN count(hit_id) = 0 THEN 'lost'
            WHEN bool_or(may_advertise) THEN 'recovered' ELSE 'analytics_only' END AS outcome
FROM (SELECT DISTINCT order_id FROM reconciled WHERE mode = 'FM-01')
LEFT JOIN identified_hits ON transaction_id = order_id AND event_name = 'purchase' AND feed = 'server'
GROUP BY 1
