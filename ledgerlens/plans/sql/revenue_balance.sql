SELECT grouping(session_source) = 1 AS is_total, session_source, session_medium, count(*) AS row_count,
       ifnull(sum(ga4_revenue), 0)::BIGINT AS tracked_revenue,
       ifnull(sum(total_price), 0) AS ledger_revenue,
       ifnull(sum(revenue_delta), 0) AS revenue_delta
FROM reconciled
GROUP BY GROUPING SETS ((session_source, session_medium), ())
