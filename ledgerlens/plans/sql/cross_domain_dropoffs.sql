SELECT *
FROM (SELECT transaction_id, event_timestamp_utc, ga4_revenue, page_referrer,
             (SELECT paid_source FROM paid_referrers WHERE contains(page_referrer, referrer_host)
              ORDER BY length(referrer_host) DESC, referrer_host LIMIT 1) AS paid_source
      FROM purchases
      WHERE session_source = '(direct)')
WHERE paid_source IS NOT NULL
