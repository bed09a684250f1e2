SELECT order_id,
       CASE WHEN reversed THEN 'reversed'
            WHEN price IS NULL OR price <= 0 THEN 'unpriced'
            WHEN transaction_id IS NULL THEN 'untracked'
            WHEN granted_at IS NULL THEN 'no_consent'
            ELSE 'deliver'
       END AS outcome,
       if(outcome = 'deliver', 'purchase_' || order_id || '_' || granted_at, NULL) AS event_id,
       if(outcome = 'deliver', make_timestamp(granted_at), NULL) AS converted_at,
       if(outcome = 'deliver', price, NULL) AS conversion_value
FROM (SELECT order_id, min(total_price) AS price,
             bool_or(financial_status IN ('voided', 'refunded', 'cancelled')) AS reversed
      FROM current_ledger
      WHERE order_id NOT IN ('', '(not set)')
      GROUP BY 1)
LEFT JOIN (SELECT transaction_id, min(event_timestamp) FILTER (ad_storage = 'granted') AS granted_at
           FROM tag_hits
           WHERE event_name = 'purchase' AND event_timestamp IS NOT NULL
           GROUP BY 1) ON transaction_id = order_id
