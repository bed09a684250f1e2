WITH spellings AS (
    SELECT id, translate(regexp_replace(id, '^[ \t\r\n]*#?|[ \t\r\n]+$', '', 'g'),
                         'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS sale
    FROM (SELECT order_id AS id FROM ledger_orders UNION SELECT transaction_id FROM purchases)
    WHERE sale <> '' AND id <> '(not set)'
), standing AS (
    SELECT *
    FROM (SELECT sale, ifnull(sum(total_price), 0) AS net,
                 dense_rank() OVER (ORDER BY min(browser),
                                    min(created_at_utc) >= TIMESTAMPTZ '2021-01-16 00:00:00+00') AS stratum
          FROM ledger_orders JOIN spellings ON id = order_id
          GROUP BY sale
          HAVING count(*) FILTER (financial_status IN ('voided', 'refunded', 'cancelled')) = 0)
    LEFT JOIN (SELECT DISTINCT ON (sale) sale, source, medium, campaign
               FROM purchases JOIN spellings ON id = transaction_id
               ORDER BY event_timestamp, utm_source, utm_medium, utm_campaign) USING (sale)
), pools AS (
    -- Pool 0 takes the strata without a tracked order.
    SELECT if(stratum IN (SELECT stratum FROM standing WHERE source IS NOT NULL), stratum, 0) AS pool,
           (100 * sum(net))::HUGEINT AS cents
    FROM standing
    WHERE source IS NULL
    GROUP BY 1
), allotted AS (
    -- Every tracked order of a pool gets an equal part, in the order of the channels.
    SELECT ifnull(source, 'direct') AS source, ifnull(medium, 'none') AS medium,
           ifnull(campaign, 'not set') AS campaign,
           cents * row_number() OVER turn // count(*) OVER (PARTITION BY pool)
               - cents * (row_number() OVER turn - 1) // count(*) OVER (PARTITION BY pool) AS part
    FROM pools LEFT JOIN standing s ON s.source IS NOT NULL AND pool IN (0, stratum)
    WINDOW turn AS (PARTITION BY pool ORDER BY s.source, s.medium, s.campaign)
)
SELECT source, medium, campaign, count(net) AS tracked_orders, ifnull(sum(net), 0) AS ledger_revenue,
       (ifnull(sum(part), 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS estimated_untracked_revenue
FROM (SELECT * FROM standing WHERE source IS NOT NULL UNION ALL BY NAME SELECT * FROM allotted)
GROUP BY 1, 2, 3
