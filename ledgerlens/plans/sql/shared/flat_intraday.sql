-- Every intraday event with its parameters as columns.
SELECT *,
       make_timestamp(event_timestamp) AS event_timestamp_utc,
       traffic_source.source AS session_source,
       traffic_source.medium AS session_medium,
       [p.value FOR p IN event_params IF p.key = 'transaction_id'][1].string_value AS transaction_id,
       [p.value FOR p IN event_params IF p.key = 'value'][1].int_value AS ga4_revenue,
       [p.value FOR p IN event_params IF p.key = 'utm_source'][1].string_value AS utm_source,
       [p.value FOR p IN event_params IF p.key = 'utm_medium'][1].string_value AS utm_medium,
       [p.value FOR p IN event_params IF p.key = 'utm_campaign'][1].string_value AS utm_campaign
FROM intraday_events
