SELECT *,
       round(10000 * abs(purchase_count - order_count) / nullif(order_count, 0)) / 100 AS divergence_pct,
       100 * abs(purchase_count - order_count) > 2 * order_count AS alert,
       NOT alert AS publishable
FROM (SELECT (SELECT count(*) FROM purchases) AS purchase_count,
             (SELECT count(order_id) FROM ledger_orders) AS order_count)
