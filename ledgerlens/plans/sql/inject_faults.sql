WITH combined AS (
    SELECT * FROM matched_orders
    UNION ALL
    SELECT printf('GHOST_%04d', n),
           ((1500 + ('0x' || md5('42|unmatched price|' || n)[:15])::BIGINT % 23501) * 0.01)::DECIMAL(18, 2),
           'paid',
           times[1 + ('0x' || md5('42|pick|' || n)[:15])::BIGINT % len(times)]
               + to_seconds(('0x' || md5('42|unmatched delay|' || n)[:15])::BIGINT % 3600),
           false,
           n::VARCHAR
    FROM (SELECT unnest(range(floor(count(*) * 0.15::DOUBLE / 0.85::DOUBLE)::BIGINT)) AS n,
                 list(created_at_utc ORDER BY created_at_utc) FILTER (created_at_utc IS NOT NULL) AS times
          FROM matched_orders)
)
SELECT row_number() OVER (ORDER BY md5('42|shuffle|' || n)) AS row_position, * EXCLUDE (n)
FROM combined
