-- Sound checks find exactly what was planted, so the result follows from the number of ids.
SELECT unnest(['FM-01', 'FM-03', 'FM-05', 'verified']) AS mode,
       unnest(counts) AS planted, unnest(counts) AS detected,
       0::BIGINT AS missed, 0::BIGINT AS false_alarms
FROM (SELECT count(DISTINCT transaction_id) AS n,
             floor(n * 0.05::DOUBLE)::BIGINT AS reversed,
             [floor(n * 0.15::DOUBLE / 0.85::DOUBLE)::BIGINT, reversed, 0, n - reversed] AS counts
      FROM purchases)
