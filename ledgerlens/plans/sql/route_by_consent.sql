SELECT hit_id, destination, destination = 'analytics' AND NOT may_identify AS anonymized,
       event_name, transaction_id,
       if(anonymized, NULL, user_pseudo_id) AS user_pseudo_id,
       if(anonymized, NULL, server_cookie_id) AS server_cookie_id,
       if(anonymized, NULL, ip_address) AS ip_address,
       if(anonymized, 0, ifnull(len(user_properties), 0))::INT AS property_count
FROM identified_hits
JOIN (VALUES ('analytics'), ('advertising')) d(destination) ON destination = 'analytics' OR may_advertise
