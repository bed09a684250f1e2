SELECT event_timestamp_utc::DATE AS day, count(*) AS purchases,
       count(*) FILTER (gap = 0) AS double_fires,
       ifnull(sum(ga4_revenue) FILTER (gap = 0), 0)::BIGINT AS double_fire_revenue,
       count(*) FILTER (gap > 0) AS reloads,
       ifnull(sum(ga4_revenue) FILTER (gap > 0), 0)::BIGINT AS reload_revenue
FROM (SELECT *, event_timestamp - lag(event_timestamp) OVER fires AS gap
      FROM purchases
      WHERE transaction_id NOT IN ('', '(not set)')
      WINDOW fires AS (PARTITION BY transaction_id ORDER BY event_timestamp, ifnull(ga4_revenue, 0)))
GROUP BY 1
