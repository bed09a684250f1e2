SELECT *, records_in - records_out - records_accumulated - records_lost AS residual,
       residual = 0 AS balanced
FROM (SELECT (SELECT count(order_id) FROM ledger_orders) AS records_in,
             count(*) FILTER (mode = 'verified' AND join_bucket = 'both') AS records_out,
             count(*) FILTER (mode = 'FM-03') AS records_accumulated,
             count(*) FILTER (mode = 'FM-01') AS records_lost
      FROM reconciled)
