WITH mended AS (
    SELECT row_number() OVER () AS n, event_name, transaction_id, user_pseudo_id, event_timestamp_utc,
           ifnull(ga4_revenue, 0) AS revenue,
           [utm_source, utm_medium, utm_campaign] AS own, if(repaired, tags, own) AS now,
           tagged OR repaired AS has_tags,
           (SELECT paid_source FROM paid_referrers
            WHERE session_source = '(direct)' AND contains(page_referrer, referrer_host)
            ORDER BY length(referrer_host) DESC, referrer_host LIMIT 1) AS paid
    FROM addressed_events
), credited AS (
    SELECT p.revenue, p.own,
           CASE WHEN p.has_tags THEN p.now
                WHEN t.has_tags THEN t.now
                WHEN p.paid IS NOT NULL THEN [p.paid, NULL, NULL]
                ELSE p.own
           END AS credit
    FROM mended p
    LEFT JOIN (SELECT * FROM mended WHERE has_tags) t
         ON t.user_pseudo_id = p.user_pseudo_id
        AND t.event_timestamp_utc BETWEEN p.event_timestamp_utc - INTERVAL 30 DAY AND p.event_timestamp_utc
    WHERE p.event_name = 'purchase' AND p.transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.n
                               ORDER BY t.event_timestamp_utc DESC, t.now[1], t.now[2], t.now[3]) = 1
), moves AS (
    SELECT revenue,
           [[ifnull(c[1], 'direct'), ifnull(c[2], 'none'), ifnull(c[3], 'not set')] FOR c IN [own, credit]] AS ends
    FROM credited
)
SELECT c[1] AS source, c[2] AS medium, c[3] AS campaign,
       count(*) FILTER (c = ends[1]) AS purchases_before,
       count(*) FILTER (c = ends[2]) AS purchases_after,
       sum(if(c = ends[1], revenue, 0))::BIGINT AS revenue_before,
       sum(if(c = ends[2], revenue, 0))::BIGINT AS revenue_after,
       sum(if(c <> ends[1], revenue, 0))::BIGINT AS revenue_in,
       sum(if(c <> ends[2], revenue, 0))::BIGINT AS revenue_out
FROM (SELECT *, unnest(list_distinct(ends)) AS c FROM moves)
GROUP BY c
