SELECT hit_id, event_id, event_name, transaction_id, feed, received_at AT TIME ZONE 'UTC' AS received_at,
       if(event_id IS NULL, 1, count(*) OVER (PARTITION BY event_id)) AS copies
FROM identified_hits
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY received_at, hit_id) = 1
