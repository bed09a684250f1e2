SELECT event_date, event_name, sum(daily)::BIGINT AS daily_rows, sum(intraday)::BIGINT AS intraday_rows,
       count(*) FILTER (daily > 0 AND intraday > 0) AS in_both,
       count(*) FILTER (intraday = 0) AS daily_only,
       count(*) FILTER (daily = 0) AS intraday_only
FROM (SELECT event_date, event_name,
             count(*) - count(exported_at) AS daily, count(exported_at) AS intraday
      FROM (SELECT * FROM web_events UNION ALL BY NAME SELECT * FROM intraday_events)
      GROUP BY event_date, event_name, event_timestamp, stream_id, user_pseudo_id)
WHERE event_date IN (SELECT event_date FROM web_events INTERSECT SELECT event_date FROM intraday_events)
GROUP BY 1, 2
