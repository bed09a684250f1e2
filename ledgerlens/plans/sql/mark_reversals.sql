SELECT * EXCLUDE (row_key),
       if(row_number() OVER (ORDER BY md5('42|reverse|' || row_key)) > floor(count(*) OVER () * 0.05::DOUBLE),
          'paid', ['voided', 'refunded'][1 + ('0x' || md5('42|kind|' || row_key)[:15])::BIGINT % 2])
           AS financial_status
FROM cleaned_export
