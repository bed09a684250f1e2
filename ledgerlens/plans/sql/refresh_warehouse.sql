SELECT 1 AS edition, * FROM channel_totals
UNION ALL
SELECT 2, ifnull(utm_source, 'direct'), ifnull(utm_medium, 'none'), ifnull(utm_campaign, 'not set'),
       count(ga4_revenue), sum(ga4_revenue)::BIGINT AS reported,
       count(*) FILTER (transaction_id IS NULL OR order_id IS NOT NULL AND reversed IS NOT TRUE),
       ifnull(sum(ga4_revenue) FILTER (reversed), 0)::BIGINT AS leak,
       round(10000.0 * leak / reported) / 100
FROM (SELECT * FROM (SELECT * FROM flat_events
                     UNION ALL BY NAME
                     SELECT * FROM flat_intraday WHERE event_date NOT IN (SELECT event_date FROM web_events))
      WHERE event_name = 'purchase' AND transaction_id IS NOT NULL)
FULL JOIN (SELECT order_id, financial_status IN ('voided', 'refunded', 'cancelled') AS reversed
           FROM current_ledger) ON transaction_id = order_id
WHERE transaction_id IS NOT NULL OR order_id IS NULL
GROUP BY 2, 3, 4
HAVING reported > 0
