SELECT financial_status, count(*) AS order_count, count(*) FILTER (delay <= 300) AS within_window,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
       list(delay ORDER BY delay)[(count(*) * 9 + 9) // 10] AS p90_seconds,
       max(delay) AS max_seconds
FROM (SELECT financial_status, date_diff('second', created_at_utc, updated_at_utc) AS delay
      FROM checked_updates
      WHERE problem IS NULL AND financial_status IN ('voided', 'refunded', 'cancelled')
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at_utc, update_id) = 1)
GROUP BY 1
