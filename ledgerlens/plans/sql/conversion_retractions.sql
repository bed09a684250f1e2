SELECT event_id, transaction_id,
       [p.value FOR p IN event_params IF p.key = 'value'][1].int_value AS revenue,
       financial_status, updated_at_utc AS reversed_at
FROM identified_hits JOIN latest_updates ON order_id = transaction_id
WHERE event_name = 'purchase' AND may_advertise AND event_id IS NOT NULL AND reversed
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY hit_id) = 1
