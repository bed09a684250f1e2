SELECT source, medium, campaign, count(ga4_revenue) AS ga4_reported_conversions,
       sum(ga4_revenue)::BIGINT AS ga4_reported_revenue,
       count(*) FILTER (NOT reversed) AS true_conversions,
       ifnull(sum(ga4_revenue) FILTER (reversed), 0)::BIGINT AS phantom_revenue_leak,
       round(10000.0 * phantom_revenue_leak / ga4_reported_revenue) / 100 AS over_attribution_error_pct
FROM purchases
LEFT JOIN (SELECT order_id,
                  ifnull(financial_status IN ('voided', 'refunded', 'cancelled'), false) AS reversed
           FROM checked_updates
           WHERE problem IS NULL AND updated_at_utc <= TIMESTAMP '2021-01-16'
           QUALIFY row_number() OVER (PARTITION BY order_id
                                      ORDER BY updated_at_utc DESC, update_id DESC) = 1)
     ON order_id = transaction_id
WHERE event_timestamp_utc <= TIMESTAMP '2021-01-16'
GROUP BY 1, 2, 3
HAVING sum(ga4_revenue) > 0
