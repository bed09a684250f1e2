SELECT *, total_price - tracked_amount AS revenue_delta
FROM (SELECT transaction_id,
             coalesce(ga4_revenue::DECIMAL(38, 2), try_cast(value_double::VARCHAR AS DECIMAL(38, 2)))
                 AS tracked_amount,
             total_price, financial_status
      FROM reconciled
      WHERE mode = 'verified')
WHERE abs(total_price - tracked_amount) >= 1
