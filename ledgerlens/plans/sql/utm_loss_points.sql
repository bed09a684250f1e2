SELECT event_name, host, count(*) AS sessions, count(*) FILTER (bought) AS buying_sessions
FROM (SELECT *
      FROM (SELECT *,
                   if(contains(page_location, '://'),
                      regexp_split_to_array(page_location[strpos(page_location, '://') + 3:], '[/?#]')[1],
                      NULL) AS host,
                   min(event_timestamp) FILTER (tagged) OVER visit AS first_tagged,
                   bool_or(event_name = 'purchase') OVER visit AS bought
            FROM flat_events
            WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
            WINDOW visit AS (PARTITION BY user_pseudo_id, session_id))
      WHERE NOT tagged AND event_timestamp > first_tagged
      QUALIFY row_number() OVER (PARTITION BY user_pseudo_id, session_id
                                 ORDER BY event_timestamp, event_name, host) = 1)
GROUP BY 1, 2
