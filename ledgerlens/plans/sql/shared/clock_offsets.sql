-- The whole hours by which each stream's clock best fits the orders.
SELECT stream_id, pairs, shift::INT AS offset_hours,
       max(fits) FILTER (shift = 0) OVER (PARTITION BY stream_id) AS fit_unshifted, fits AS fit_shifted
FROM (SELECT stream_id, shift, count(*) AS pairs,
             count(*) FILTER (abs(event_timestamp + shift * 3600000000 - epoch_us(created_at_utc)) < 301000000)
                 AS fits
      FROM (SELECT * FROM reconciled WHERE join_bucket = 'both'
            QUALIFY count(*) OVER (PARTITION BY order_id) = 1), range(-14, 15) shifts(shift)
      WHERE created_at_utc IS NOT NULL
      GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY fits DESC, abs(shift), shift) = 1
