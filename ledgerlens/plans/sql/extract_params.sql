SELECT event_date, event_timestamp, event_name, user_pseudo_id, page_location, page_referrer,
       transaction_id, utm_source, session_id, ga4_revenue AS value_int, value_double,
       ifnull(len(used) > list_unique(used), false) AS repeated_key
FROM (SELECT *, [p.key FOR p IN event_params
                 IF p.key IN ('page_location', 'page_referrer', 'transaction_id', 'utm_source',
                              'session_id', 'value')] AS used
      FROM flat_events)
