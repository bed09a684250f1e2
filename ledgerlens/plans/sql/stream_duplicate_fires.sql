SELECT transaction_id, count(*) AS fire_count, count(DISTINCT event_timestamp) AS distinct_times,
       min(event_timestamp_utc) AS first_fire_at, max(event_timestamp_utc) AS last_fire_at
FROM flat_intraday
WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
GROUP BY 1
HAVING fire_count > 1
