SELECT hit_id, destination, event_id, feed,
       if(destination = 'advertising' OR may_identify, user_pseudo_id, NULL) AS user_pseudo_id,
       if(destination = 'advertising' OR may_identify, ip_address, NULL) AS ip_address
FROM (SELECT * FROM identified_hits
      WHERE event_timestamp IS NULL OR epoch_us(received_at) - event_timestamp <= 3600000000
      QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY received_at, hit_id) = 1)
JOIN (VALUES ('analytics'), ('advertising')) d(destination) ON destination = 'analytics' OR may_advertise
