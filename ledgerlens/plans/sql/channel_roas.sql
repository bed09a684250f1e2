SELECT *,
       if(spend > 0, reported_revenue / spend::DOUBLE, NULL) AS reported_roas,
       if(spend > 0, (reported_revenue - phantom_revenue) / spend::DOUBLE, NULL) AS true_roas
FROM (SELECT source, medium, campaign, ifnull(sum(spend), 0) AS spend,
             ifnull(sum(ga4_revenue), 0)::BIGINT AS reported_revenue,
             ifnull(sum(ga4_revenue) FILTER (phantom), 0)::BIGINT AS phantom_revenue
      FROM (SELECT source, medium, campaign, ga4_revenue,
                   transaction_id IN (SELECT order_id FROM reconciled WHERE mode = 'FM-03') AS phantom
            FROM purchases
            UNION ALL BY NAME
            SELECT ifnull(utm_source, 'direct') AS source, ifnull(utm_medium, 'none') AS medium,
                   ifnull(utm_campaign, 'not set') AS campaign, spend
            FROM ad_spend)
      GROUP BY 1, 2, 3)
