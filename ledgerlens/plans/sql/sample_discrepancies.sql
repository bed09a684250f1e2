SELECT mode, day,
       (row_number() OVER (PARTITION BY mode, day ORDER BY md5('42|sample|' || id)))::INT AS pick,
       id AS transaction_id,
       count(*) OVER (PARTITION BY mode, day) AS population
FROM (SELECT coalesce(transaction_id, order_id) AS id, min(mode) AS mode,
             coalesce(min(created_at_utc) AT TIME ZONE 'UTC', min(event_timestamp_utc))::DATE AS day
      FROM reconciled
      GROUP BY 1)
WHERE mode <> 'verified'
QUALIFY pick <= 10
