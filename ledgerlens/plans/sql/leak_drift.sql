SELECT failure AS mode,
       count(*) FILTER (dated.mode = failure AND NOT is_after) AS failures_before,
       count(*) FILTER (dated.mode = failure AND is_after) AS failures_after,
       100 * failures_before / nullif(count(*) FILTER (NOT is_after), 0) AS rate_before_pct,
       100 * failures_after / nullif(count(*) FILTER (is_after), 0) AS rate_after_pct,
       rate_after_pct - rate_before_pct AS change_points
FROM (VALUES ('FM-01'), ('FM-03'), ('FM-05')) failures(failure)
LEFT JOIN (SELECT mode, coalesce(created_at_utc AT TIME ZONE 'UTC', event_timestamp_utc)
                            >= TIMESTAMP '2021-01-16' AS is_after
           FROM reconciled) dated ON true
GROUP BY failure
