SELECT count(ga4_revenue) AS ga4_reported_conversions,
       ifnull(sum(ga4_revenue), 0)::BIGINT AS ga4_reported_revenue,
       count(*) FILTER (mode = 'verified') AS true_conversions,
       ifnull(sum(ga4_revenue) FILTER (mode = 'FM-03'), 0)::BIGINT AS phantom_revenue_leak,
       round(10000.0 * phantom_revenue_leak / nullif(ga4_reported_revenue, 0)) / 100
           AS over_attribution_error_pct
FROM reconciled
