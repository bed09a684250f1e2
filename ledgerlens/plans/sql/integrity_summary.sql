SELECT integrity_status, count(*) AS row_count,
       round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS share_pct
FROM reconciled
GROUP BY 1
