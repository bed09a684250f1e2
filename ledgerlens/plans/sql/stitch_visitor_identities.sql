WITH RECURSIVE people AS (
    SELECT user_pseudo_id, count(DISTINCT server_cookie_id) > 5 AS is_shared
    FROM tag_hits WHERE user_pseudo_id IS NOT NULL GROUP BY 1
), links AS (
    SELECT * FROM (SELECT user_pseudo_id, 'cookie ' || server_cookie_id AS hub FROM tag_hits
                   UNION
                   SELECT user_pseudo_id, 'customer ' || customer_id
                   FROM tag_hits JOIN ledger_orders ON order_id = transaction_id
                   WHERE order_id NOT IN ('', '(not set)'))
    WHERE hub IS NOT NULL AND user_pseudo_id IN (SELECT user_pseudo_id FROM people WHERE NOT is_shared)
), reachable(origin, reached) AS (
    SELECT user_pseudo_id, user_pseudo_id FROM people
    UNION
    SELECT origin, b.user_pseudo_id
    FROM reachable JOIN links a ON a.user_pseudo_id = reached JOIN links b USING (hub)
)
SELECT origin AS user_pseudo_id, min(reached) AS identity_id, count(DISTINCT reached) AS visitors,
       count(DISTINCT hub) FILTER (hub LIKE 'customer %') AS customers, is_shared
FROM reachable
JOIN people ON people.user_pseudo_id = origin
LEFT JOIN links ON links.user_pseudo_id = reached
GROUP BY origin, is_shared
