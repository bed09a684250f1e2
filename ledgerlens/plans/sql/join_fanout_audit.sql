SELECT transaction_id, purchase_rows, order_rows, count(*) AS joined_rows,
       ifnull(sum(ga4_revenue) - revenue, 0)::BIGINT AS excess_tracked_revenue,
       ifnull(sum(total_price) - price, 0) AS excess_ledger_revenue
FROM reconciled
JOIN (SELECT transaction_id, count(*) AS purchase_rows, sum(ga4_revenue) AS revenue
      FROM purchases GROUP BY 1) USING (transaction_id)
JOIN (SELECT order_id, count(*) AS order_rows, sum(total_price) AS price
      FROM ledger_orders GROUP BY 1) USING (order_id)
GROUP BY transaction_id, purchase_rows, order_rows, revenue, price
HAVING joined_rows > 1
