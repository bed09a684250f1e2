SELECT date_trunc('hour', exported_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS events,
       count(*) FILTER (event_name = 'purchase') AS purchase_events,
       count(*) FILTER (no_id) AS missing_id,
       count(*) FILTER (no_revenue) AS missing_revenue,
       count(*) FILTER (repeats) AS repeated_key,
       count(*) FILTER (user_pseudo_id IS NULL) AS missing_visitor,
       count(*) FILTER (delayed) AS late,
       count(*) FILTER (no_id OR no_revenue OR repeats OR user_pseudo_id IS NULL OR delayed) AS faulty
FROM (SELECT *,
             event_name = 'purchase' AND transaction_id IS NULL AS no_id,
             event_name = 'purchase' AND ga4_revenue IS NULL AS no_revenue,
             [p.key FOR p IN event_params IF p.key IS NOT NULL] AS keys,
             len(keys) > list_unique(keys) AS repeats,
             epoch_us(exported_at) - event_timestamp > 300000000 AS delayed
      FROM flat_intraday)
GROUP BY 1
