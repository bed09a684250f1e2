SELECT mode, severity, probability, severity * probability AS rpn, findings,
       (row_number() OVER (ORDER BY severity * probability DESC, mode))::INT AS priority
FROM (SELECT 'FM-01', 9, 7, count(*) FROM reconciled WHERE mode = 'FM-01'
      UNION ALL
      SELECT 'FM-02', 8, 6, count(*) FROM purchases
      WHERE session_source = '(direct)'
        AND EXISTS (SELECT 1 FROM paid_referrers WHERE contains(page_referrer, referrer_host))
      UNION ALL
      SELECT 'FM-03', 8, 3, count(*) FROM reconciled WHERE mode = 'FM-03'
      UNION ALL
      SELECT 'FM-04', 7, 6, count(*) FROM purchases WHERE NOT tagged
      UNION ALL
      SELECT 'FM-05', 6, 4, count(*) FILTER (fires > 1)
      FROM (SELECT count(*) AS fires FROM purchases GROUP BY transaction_id)
     ) register(mode, severity, probability, findings)
