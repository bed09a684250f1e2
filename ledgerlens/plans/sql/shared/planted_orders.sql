-- Untracked orders that make up 15% of the ledger once added, at times resampled from it.
SELECT printf('GHOST_%04d', n) AS order_id,
       ((1500 + ('0x' || md5('42|unmatched price|' || n)[:15])::BIGINT % 23501) * 0.01)::DECIMAL(18, 2)
           AS total_price,
       'paid' AS financial_status,
       times[1 + ('0x' || md5('42|pick|' || n)[:15])::BIGINT % len(times)]
           + to_seconds(('0x' || md5('42|unmatched delay|' || n)[:15])::BIGINT % 3600)
           AS created_at_utc,
       false AS has_ga4_match
FROM (SELECT unnest(range(floor(count(*) * 0.15::DOUBLE / 0.85::DOUBLE)::BIGINT)) AS n,
             list(created_at_utc AT TIME ZONE 'UTC' ORDER BY created_at_utc)
                 FILTER (created_at_utc IS NOT NULL) AS times
      FROM ledger_orders)
