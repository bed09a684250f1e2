-- Chains are built backwards from the paths without a rule; rules never reached that way loop.
WITH RECURSIVE arriving AS (
    SELECT from_path, to_path AS final_path, 1::BIGINT AS hops,
           if(NOT keeps_query, from_path, NULL) AS stripped_at
    FROM url_redirects
    WHERE to_path NOT IN (SELECT from_path FROM url_redirects)
    UNION ALL
    SELECT rule.from_path, final_path, hops + 1, if(NOT keeps_query, rule.from_path, stripped_at)
    FROM url_redirects rule JOIN arriving ON rule.to_path = arriving.from_path
)
SELECT from_path, hops IS NULL AS loops, final_path, hops, stripped_at
FROM url_redirects LEFT JOIN arriving USING (from_path)
