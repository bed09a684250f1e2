SELECT user_pseudo_id, min(event_timestamp_utc) AS session_start, max(event_timestamp_utc) AS session_end,
       count(*) AS events,
       count(transaction_id) FILTER (event_name = 'purchase') AS purchases,
       ifnull(sum(ga4_revenue) FILTER (event_name = 'purchase' AND transaction_id IS NOT NULL), 0)::BIGINT
           AS revenue,
       ifnull(first(utm_source ORDER BY event_timestamp, utm_source) FILTER (tagged), 'direct') AS source
FROM (SELECT *, count(*) FILTER (pause > 1800000000)
                    OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit
      FROM (SELECT *, event_timestamp - lag(event_timestamp)
                          OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS pause
            FROM flat_events
            WHERE user_pseudo_id IS NOT NULL))
GROUP BY user_pseudo_id, visit
