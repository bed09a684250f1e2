WITH standing AS (
    SELECT * FROM ledger_orders
    WHERE NOT ifnull(financial_status IN ('voided', 'refunded', 'cancelled'), false)
), firsts AS (
    SELECT transaction_id, first(ifnull(ga4_revenue, 0) ORDER BY event_timestamp, ifnull(ga4_revenue, 0)) AS revenue,
           EXISTS (SELECT 1 FROM ledger_orders WHERE order_id = transaction_id) AS ordered,
           EXISTS (SELECT 1 FROM standing WHERE order_id = transaction_id) AS stands
    FROM purchases
    GROUP BY 1
)
SELECT step, ifnull(sum(amount), 0)::DECIMAL(38, 2) AS amount
FROM (SELECT 'tracked', sum(ga4_revenue)::DECIMAL(38, 2) FROM purchases
      UNION ALL SELECT 'duplicates', -sum(ga4_revenue)::BIGINT FROM purchases
      UNION ALL SELECT 'duplicates', sum(revenue)::BIGINT FROM firsts
      UNION ALL SELECT 'ghosts', -sum(revenue)::BIGINT FROM firsts WHERE NOT ordered
      UNION ALL SELECT 'reversed', -sum(revenue)::BIGINT FROM firsts WHERE ordered AND NOT stands
      UNION ALL SELECT 'amounts', -sum(revenue)::BIGINT FROM firsts WHERE stands
      UNION ALL SELECT 'amounts', sum(total_price) FROM standing SEMI JOIN firsts ON order_id = transaction_id
      UNION ALL SELECT 'suppressed', sum(total_price) FROM standing ANTI JOIN firsts ON order_id = transaction_id
                WHERE order_id IS NOT NULL
      UNION ALL SELECT 'unkeyed', sum(total_price) FROM standing WHERE order_id IS NULL
      UNION ALL SELECT 'ledger_net', sum(total_price) FROM standing) parts(step, amount)
GROUP BY step
