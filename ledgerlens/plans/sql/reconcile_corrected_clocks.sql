SELECT transaction_id, stream_id, hours AS offset_hours, corrected_at, ga4_revenue,
       order_id, created_at_utc, total_price,
       CASE WHEN transaction_id IS NULL THEN if(order_id IS NULL, 'verified', 'FM-01')
            WHEN order_id IS NULL THEN 'FM-05'
            ELSE if(financial_status IN ('voided', 'refunded', 'cancelled'), 'FM-03', 'verified')
       END AS mode,
       ifnull(abs(event_timestamp - epoch_us(created_at_utc)) >= 301000000, false) AS rescued
FROM (SELECT *, ifnull(offset_hours, 0) AS hours, event_timestamp_utc + to_hours(hours) AS corrected_at
      FROM purchases LEFT JOIN clock_offsets USING (stream_id))
FULL JOIN ledger_orders
     ON transaction_id = order_id AND abs(epoch_us(corrected_at) - epoch_us(created_at_utc)) < 301000000
