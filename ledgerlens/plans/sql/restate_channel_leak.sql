SELECT source, medium, campaign,
       ifnull(sum(ga4_revenue) FILTER (was_phantom), 0)::BIGINT AS leak_before,
       ifnull(sum(ga4_revenue) FILTER (ifnull(reversed, was_phantom)), 0)::BIGINT AS leak_after,
       count(*) FILTER (reversed AND NOT was_phantom) AS newly_reversed,
       count(*) FILTER (was_phantom AND NOT reversed) AS reinstated
FROM (SELECT *, transaction_id IN (SELECT order_id FROM reconciled WHERE mode = 'FM-03') AS was_phantom
      FROM purchases)
LEFT JOIN latest_updates ON order_id = transaction_id
GROUP BY 1, 2, 3
