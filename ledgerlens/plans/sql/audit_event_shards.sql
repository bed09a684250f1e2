SELECT calendar.event_date, count(event_name) AS events,
       count(*) FILTER (event_name = 'purchase') AS purchase_events,
       count(DISTINCT user_pseudo_id) AS visitors,
       count(*) FILTER (strftime(make_timestamp(event_timestamp), '%Y%m%d') <> calendar.event_date)
           AS off_day_events,
       count(event_name) = 0 AS missing
FROM (SELECT strftime(day, '%Y%m%d') AS event_date
      FROM generate_series(DATE '2021-01-01', DATE '2021-02-03', INTERVAL 1 DAY) t(day)) calendar
LEFT JOIN web_events USING (event_date)
GROUP BY 1
