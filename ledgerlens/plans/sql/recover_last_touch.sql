SELECT p.transaction_id, p.user_pseudo_id, p.event_timestamp_utc, p.ga4_revenue,
       t.event_timestamp_utc AS touch_at, t.utm_source AS touch_source,
       t.utm_medium AS touch_medium, t.utm_campaign AS touch_campaign
FROM (SELECT *, row_number() OVER () AS purchase FROM purchases WHERE NOT tagged) p
LEFT JOIN (SELECT * FROM flat_events WHERE tagged) t
     ON t.user_pseudo_id = p.user_pseudo_id
    AND t.event_timestamp_utc BETWEEN p.event_timestamp_utc - INTERVAL 30 DAY AND p.event_timestamp_utc
QUALIFY row_number() OVER (PARTITION BY purchase
                           ORDER BY t.event_timestamp DESC, t.utm_source, t.utm_medium, t.utm_campaign) = 1
