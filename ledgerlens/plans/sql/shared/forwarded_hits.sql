-- What each target gets of each server hit.
SELECT hit_id, 'full' AS target, event_name,
       array_to_string([p.key FOR p IN event_params IF p.key IS NOT NULL], ',') AS param_keys,
       array_to_string([p.key FOR p IN user_properties IF p.key IS NOT NULL], ',') AS property_keys,
       ip_address
FROM identified_hits
WHERE feed = 'server'
UNION ALL
SELECT hit_id, 'restricted', event_name,
       array_to_string([p.key FOR p IN event_params IF p.key IN ('transaction_id', 'value')], ','),
       array_to_string([p.key FOR p IN user_properties IF p.key = 'tier'], ','),
       NULL
FROM identified_hits
WHERE feed = 'server'
