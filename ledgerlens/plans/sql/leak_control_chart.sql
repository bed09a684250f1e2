SELECT *, sqrt(baseline * (1 - baseline) / order_count) AS sigma,
       CASE WHEN rate - baseline > 3 * sigma THEN 'high'
            WHEN baseline - rate > 3 * sigma THEN 'low'
            WHEN baseline IS NOT NULL THEN 'ok' END AS signal
FROM (SELECT *, suppressed / order_count AS rate,
             sum(suppressed) OVER week / sum(order_count) OVER week AS baseline
      FROM (SELECT (created_at_utc AT TIME ZONE 'UTC')::DATE AS day, count(*) AS order_count,
                   count(*) FILTER (order_id NOT IN (SELECT transaction_id FROM purchases)) AS suppressed
            FROM ledger_orders
            WHERE order_id IS NOT NULL AND created_at_utc IS NOT NULL
            GROUP BY 1)
      WINDOW week AS (ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
