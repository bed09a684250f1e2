SELECT event_id, count(*) FILTER (may_advertise) AS granting_hits,
       count(*) FILTER (NOT may_advertise) AS withholding_hits,
       first(feed ORDER BY received_at, hit_id) AS first_feed,
       first(may_advertise ORDER BY received_at, hit_id) AS was_advertised
FROM identified_hits
WHERE event_id IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT may_advertise) = 2
