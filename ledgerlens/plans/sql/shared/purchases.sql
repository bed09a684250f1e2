-- The purchase events that have an id, with the channel they are credited to.
SELECT *,
       ifnull(utm_source, 'direct') AS source,
       ifnull(utm_medium, 'none') AS medium,
       ifnull(utm_campaign, 'not set') AS campaign
FROM flat_events
WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
