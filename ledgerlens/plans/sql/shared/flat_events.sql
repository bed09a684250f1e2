-- Every event with its parameters as columns; the first entry of a key counts.
SELECT *,
       make_timestamp(event_timestamp) AS event_timestamp_utc,
       traffic_source.source AS session_source,
       traffic_source.medium AS session_medium,
       [p.value FOR p IN event_params IF p.key = 'transaction_id'][1].string_value AS transaction_id,
       [p.value FOR p IN event_params IF p.key = 'value'][1].int_value AS ga4_revenue,
       [p.value FOR p IN event_params IF p.key = 'value'][1].double_value AS value_double,
       [p.value FOR p IN event_params IF p.key = 'utm_source'][1].string_value AS utm_source,
       [p.value FOR p IN event_params IF p.key = 'utm_medium'][1].string_value AS utm_medium,
       [p.value FOR p IN event_params IF p.key = 'utm_campaign'][1].string_value AS utm_campaign,
       [p.value FOR p IN event_params IF p.key = 'page_location'][1].string_value AS page_location,
       [p.value FOR p IN event_params IF p.key = 'page_referrer'][1].string_value AS page_referrer,
       [p.value FOR p IN event_params IF p.key = 'session_id'][1].int_value AS session_id,
       coalesce(utm_source <> '(not set)', false) AS tagged
FROM web_events
