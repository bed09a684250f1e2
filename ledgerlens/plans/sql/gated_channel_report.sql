WITH days AS (
    SELECT day, 50 * abs(sum(side)) <= count(*) FILTER (side < 0) AS passes
    FROM (SELECT event_timestamp_utc::DATE AS day, 1 AS side FROM purchases
          UNION ALL
          SELECT (created_at_utc AT TIME ZONE 'UTC')::DATE, -1 FROM ledger_orders WHERE order_id IS NOT NULL)
    GROUP BY day
), paired AS (
    SELECT *, ifnull(financial_status IN ('voided', 'refunded', 'cancelled'), false) AS reversed
    FROM purchases
    JOIN days ON day = event_timestamp_utc::DATE
    LEFT JOIN ledger_orders ON order_id = if(passes, transaction_id, NULL)
)
SELECT grouping(source) = 1 AS is_total, source, medium, campaign,
       count(*) FILTER (NOT passes) AS withheld_purchases,
       (sum((ga4_revenue IS NOT NULL)::INT) FILTER (passes))::BIGINT AS ga4_reported_conversions,
       (sum(ifnull(ga4_revenue, 0)) FILTER (passes))::BIGINT AS ga4_reported_revenue,
       (sum((order_id IS NOT NULL AND NOT reversed)::INT) FILTER (passes))::BIGINT AS true_conversions,
       (sum(if(reversed, ifnull(ga4_revenue, 0), 0)) FILTER (passes))::BIGINT AS phantom_revenue_leak,
       100 * phantom_revenue_leak / nullif(ga4_reported_revenue, 0) AS over_attribution_error_pct
FROM paired
GROUP BY GROUPING SETS ((source, medium, campaign), ())
