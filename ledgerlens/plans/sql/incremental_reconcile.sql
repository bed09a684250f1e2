SELECT transaction_id, ifnull(p.n, 0) AS purchase_rows, ifnull(o.n, 0) AS order_rows,
       ifnull(revenue, 0)::BIGINT AS tracked_revenue, ifnull(price, 0) AS ledger_revenue,
       CASE WHEN p.n IS NULL THEN 'FM-01' WHEN o.n IS NULL THEN 'FM-05'
            WHEN reversed THEN 'FM-03' ELSE 'verified' END AS mode
FROM (SELECT transaction_id, count(*) AS n, sum(ga4_revenue) AS revenue FROM purchases GROUP BY 1) p
FULL JOIN (SELECT order_id AS transaction_id, count(*) AS n, sum(total_price) AS price,
                  bool_or(financial_status IN ('voided', 'refunded', 'cancelled')) AS reversed
           FROM ledger_orders WHERE order_id IS NOT NULL GROUP BY 1) o USING (transaction_id)
