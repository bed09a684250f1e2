SELECT coalesce(r.transaction_id, order_id) AS transaction_id,
       bool_or(mode = 'FM-01') AS suppressed,
       bool_or(mode = 'FM-05') AS ghost,
       ifnull(max(fires) > 1, false) AS duplicated,
       bool_or(mode = 'FM-03') AS phantom,
       bool_or(EXISTS (SELECT 1 FROM paid_referrers
                       WHERE session_source = '(direct)' AND contains(page_referrer, referrer_host)))
           AS cross_domain,
       ifnull(bool_or(NOT tagged), false) AS unattributed
FROM reconciled r
LEFT JOIN (SELECT transaction_id AS id, count(*) AS fires FROM purchases GROUP BY 1)
     ON id = r.transaction_id
GROUP BY 1
HAVING suppressed OR ghost OR duplicated OR phantom OR unattributed
    OR bool_or(EXISTS (SELECT 1 FROM paid_referrers
                       WHERE session_source = '(direct)' AND contains(page_referrer, referrer_host)))
