SELECT transaction_id,
       if(ga4_revenue > 0, ga4_revenue,
          (2500 + ('0x' || md5('42|price|' || row_key)[:15])::BIGINT % 22501) * 0.01)::DECIMAL(18, 2)
           AS ga4_revenue,
       event_date, event_timestamp_utc
FROM cleaned_export
