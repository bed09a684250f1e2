SELECT make_timestamp(event_timestamp)::DATE AS day, count(*) AS conversions,
       count(*) FILTER (len(feeds) = 2) AS both_feeds,
       count(*) FILTER (feeds = ['browser']) AS browser_only,
       count(*) FILTER (feeds = ['server']) AS server_only,
       count(*) FILTER (NOT consented) AS consent_blocked,
       100 * server_only / conversions AS recovered_pct
FROM (SELECT event_timestamp, list(DISTINCT feed) AS feeds, bool_or(may_advertise) AS consented
      FROM identified_hits
      WHERE event_name = 'purchase' AND feed IN ('browser', 'server') AND event_id IS NOT NULL
      GROUP BY transaction_id, event_timestamp)
GROUP BY 1
