SELECT min(quarter) AS outage_start, max(quarter) + INTERVAL 15 MINUTE AS outage_end,
       sum(browser)::BIGINT AS browser_hits, sum(server)::BIGINT AS server_hits
FROM (SELECT *, quarter - row_number() OVER (ORDER BY quarter) * INTERVAL 15 MINUTE AS spell
      FROM (SELECT time_bucket(INTERVAL 15 MINUTE, received_at AT TIME ZONE 'UTC') AS quarter,
                   count(*) FILTER (feed = 'browser') AS browser, count(*) FILTER (feed = 'server') AS server
            FROM identified_hits
            GROUP BY 1)
      WHERE browser > 2 * server)
GROUP BY spell
