SELECT transaction_id, tracked_revenue, financial_status, updated_at_utc,
       CASE reversed WHEN true THEN 'FM-03' WHEN false THEN 'verified' ELSE 'FM-05' END AS mode
FROM (SELECT transaction_id, ifnull(sum(ga4_revenue), 0)::BIGINT AS tracked_revenue FROM purchases GROUP BY 1)
LEFT JOIN latest_updates ON order_id = transaction_id
