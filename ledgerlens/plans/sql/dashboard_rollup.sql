SELECT grouping(day) = 0 AS by_day, grouping(source) = 0 AS by_source, grouping(mode) = 0 AS by_mode,
       day, source, mode, count(*) AS row_count, count(DISTINCT id) AS transactions,
       ifnull(sum(ga4_revenue), 0)::BIGINT AS tracked_revenue,
       ifnull(sum(total_price), 0) AS ledger_revenue
FROM (SELECT coalesce(created_at_utc AT TIME ZONE 'UTC', event_timestamp_utc)::DATE AS day,
             ifnull(utm_source, 'direct') AS source, mode, coalesce(transaction_id, order_id) AS id,
             ga4_revenue, total_price
      FROM reconciled)
GROUP BY CUBE (day, source, mode)
HAVING row_count > 0
