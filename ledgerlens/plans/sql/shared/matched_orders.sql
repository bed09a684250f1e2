-- One control order per exported purchase. A draw is the first 60 bits of an MD5 digest.
SELECT transaction_id AS order_id,
       if(ga4_revenue > 0, ga4_revenue,
          (2500 + ('0x' || md5('42|price|' || n)[:15])::BIGINT % 22501) * 0.01)::DECIMAL(18, 2)
           AS total_price,
       if(row_number() OVER (ORDER BY md5('42|reverse|' || n)) > floor(count(*) OVER () * 0.05::DOUBLE),
          'paid', ['voided', 'refunded'][1 + ('0x' || md5('42|kind|' || n)[:15])::BIGINT % 2])
           AS financial_status,
       event_timestamp_utc + to_seconds(('0x' || md5('42|delay|' || n)[:15])::BIGINT % 300)
           AS created_at_utc,
       true AS has_ga4_match,
       n
FROM (SELECT *,
             md5(list_aggregate([concat_ws(':', strlen(cell), cell, '|') FOR cell IN
                                 [transaction_id, ga4_revenue::VARCHAR,
                                  epoch_us(event_timestamp_utc)::VARCHAR]],
                                'string_agg', ''))
                 || '#' || row_number() OVER (PARTITION BY transaction_id, ga4_revenue,
                                                           event_timestamp_utc) AS n
      FROM cleaned_export)
