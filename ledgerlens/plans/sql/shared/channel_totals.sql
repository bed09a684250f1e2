-- The health of each channel that reports revenue, over all dates.
SELECT ifnull(source, 'direct') AS source, ifnull(medium, 'none') AS medium,
       ifnull(campaign, 'not set') AS campaign,
       count(ga4_revenue) AS ga4_reported_conversions,
       sum(ga4_revenue)::BIGINT AS ga4_reported_revenue,
       count(*) FILTER (mode = 'verified') AS true_conversions,
       ifnull(sum(ga4_revenue) FILTER (mode = 'FM-03'), 0)::BIGINT AS phantom_revenue_leak,
       round(10000.0 * phantom_revenue_leak / ga4_reported_revenue) / 100 AS over_attribution_error_pct
FROM reconciled
GROUP BY 1, 2, 3
HAVING sum(ga4_revenue) > 0
