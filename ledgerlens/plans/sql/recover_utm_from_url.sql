SELECT event_timestamp, event_name, user_pseudo_id,
       tags[1] AS url_source, tags[2] AS url_medium, tags[3] AS url_campaign
FROM addressed_events
WHERE repaired
