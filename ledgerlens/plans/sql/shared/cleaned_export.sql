-- The typed export rows that have an id, keyed by content and number among copies.
SELECT *,
       md5(list_aggregate([concat_ws(':', strlen(cell), cell, '|') FOR cell IN
                           [transaction_id, ga4_revenue::VARCHAR, event_date,
                            epoch_us(event_timestamp_utc)::VARCHAR]],
                          'string_agg', ''))
           || '#' || row_number() OVER (PARTITION BY transaction_id, ga4_revenue, event_date,
                                                     event_timestamp_utc) AS row_key
FROM (SELECT regexp_replace(transaction_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS transaction_id,
             try_cast(regexp_extract(ga4_revenue, '^[\s\pZ]*(-?\d{1,16}(\.\d{1,2})?)[\s\pZ]*$', 1)
                      AS DECIMAL(18, 2)) AS ga4_revenue,
             nullif(event_date, '') AS event_date,
             try_cast(t.wall || if(t.zone SIMILAR TO '[+-].*', t.zone, '+00:00') AS TIMESTAMPTZ)
                 AT TIME ZONE 'UTC' AS event_timestamp_utc
      FROM (SELECT *,
                   regexp_extract(
                       event_timestamp_utc,
                       '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)( UTC|Z|[+-]\d\d:[0-5]\d|)$',
                       ['wall', 'zone']) AS t
            FROM purchase_exports
            WHERE transaction_id <> ''))
