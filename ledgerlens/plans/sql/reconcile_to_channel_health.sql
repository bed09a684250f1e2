-- Orders left without a purchase by the date range are suppressed, and so count for no channel.
SELECT *,
       round(10000.0 * phantom_revenue_leak / ga4_reported_revenue) / 100 AS over_attribution_error_pct,
       row_number() OVER (ORDER BY phantom_revenue_leak DESC, source, medium, campaign) AS leak_rank
FROM (SELECT ifnull(source, 'direct') AS source, ifnull(medium, 'none') AS medium,
             ifnull(campaign, 'not set') AS campaign,
             count(ga4_revenue) AS ga4_reported_conversions,
             sum(ga4_revenue)::BIGINT AS ga4_reported_revenue,
             count(*) FILTER (mode = 'verified') AS true_conversions,
             ifnull(sum(ga4_revenue) FILTER (mode = 'FM-03'), 0)::BIGINT AS phantom_revenue_leak
      FROM reconciled
      WHERE event_date BETWEEN '20210101' AND '20210131' OR join_bucket = 'neither'
      GROUP BY 1, 2, 3)
WHERE ga4_reported_revenue > 0
