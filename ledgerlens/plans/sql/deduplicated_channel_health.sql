SELECT source, medium, campaign, count(*) AS transactions,
       ifnull(sum(ga4_revenue), 0)::BIGINT AS tracked_revenue,
       ifnull(sum(ga4_revenue) FILTER (mode = 'verified'), 0)::BIGINT AS verified_revenue,
       ifnull(sum(ga4_revenue) FILTER (mode = 'FM-03'), 0)::BIGINT AS phantom_revenue,
       ifnull(sum(ga4_revenue) FILTER (mode = 'FM-05'), 0)::BIGINT AS ghost_revenue
FROM (SELECT * FROM reconciled
      WHERE transaction_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY event_timestamp, ga4_revenue, utm_source, utm_medium,
                                          utm_campaign, mode) = 1)
GROUP BY 1, 2, 3
