-- Every purchase beside every order of its id, and the unpaired rows of both sides.
SELECT p.*, o.*,
       CASE WHEN p.transaction_id IS NULL THEN if(o.order_id IS NULL, 'verified', 'FM-01')
            WHEN o.order_id IS NULL THEN 'FM-05'
            ELSE if(o.financial_status IN ('voided', 'refunded', 'cancelled'), 'FM-03', 'verified')
       END AS mode,
       CASE mode WHEN 'FM-01' THEN 'FM-01: Tracker Suppressed — Shopify Only'
                 WHEN 'FM-03' THEN 'FM-03: Phantom Purchase — Voided/Refunded'
                 WHEN 'FM-05' THEN 'FM-05: Sensor Ghost — GA4 Only'
                 WHEN 'verified' THEN 'Verified Match'
       END AS integrity_status,
       if(p.transaction_id IS NULL,
          if(o.order_id IS NULL, 'neither', 'shopify_only'),
          if(o.order_id IS NULL, 'ga4_only', 'both')) AS join_bucket,
       (ifnull(o.total_price, 0)::DECIMAL(38, 2) - ifnull(p.ga4_revenue, 0)) AS revenue_delta
FROM purchases p FULL JOIN ledger_orders o ON p.transaction_id = o.order_id
