SELECT count(*) AS total_orders,
       count(*) FILTER (has_ga4_match) AS matched_orders,
       count(*) FILTER (NOT has_ga4_match) AS unmatched_orders,
       count(*) FILTER (financial_status IN ('voided', 'refunded')) AS voided_or_refunded,
       count(*) FILTER (financial_status = 'paid') AS paid_orders,
       count(*) - count(total_price) AS null_price_orders,
       round(1000 * unmatched_orders / nullif(total_orders, 0)) / 10 AS unmatched_pct,
       round(1000 * voided_or_refunded / nullif(total_orders, 0)) / 10 AS reversed_pct
FROM ledger_orders
