-- The offset is the one in force an hour earlier on the wall, if that still fits this wall time.
SELECT stream_id, event_name, event_timestamp, wall AS plain_utc,
       wall + INTERVAL 4 HOUR AS shifted_utc,
       if(earlier AT TIME ZONE 'America/Toronto' = wall, earlier, wall AT TIME ZONE 'America/Toronto')
           AT TIME ZONE 'UTC' AS zoned_utc
FROM (SELECT *, make_timestamp(event_timestamp) AS wall,
             ((wall - INTERVAL 1 HOUR) AT TIME ZONE 'America/Toronto') + INTERVAL 1 HOUR AS earlier
      FROM web_events)
