SELECT event_date, event_timestamp, event_name, user_pseudo_id, stream_id,
       traffic_source.source AS source, traffic_source.medium AS medium
FROM web_events
WHERE event_date BETWEEN '20210101' AND '20210131'
