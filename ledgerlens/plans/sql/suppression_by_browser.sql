SELECT browser, operating_system,
       CASE created_at_utc < TIMESTAMPTZ '2021-01-16 00:00:00+00'
            WHEN true THEN 'before' WHEN false THEN 'after' ELSE 'undated' END AS period,
       count(*) AS order_count, count(*) FILTER (untracked) AS suppressed,
       ifnull(sum(total_price) FILTER (untracked), 0) AS suppressed_revenue,
       100 * suppressed / order_count AS suppressed_pct
FROM (SELECT *, order_id NOT IN (SELECT transaction_id FROM purchases) AS untracked
      FROM ledger_orders WHERE order_id IS NOT NULL)
GROUP BY 1, 2, 3
