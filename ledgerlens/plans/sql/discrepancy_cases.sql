WITH news AS (
    SELECT *
    FROM (SELECT transaction_id AS id, true AS is_purchase,
                 if(regexp_full_match(event_date, '\d{8}'), try_strptime(event_date, '%Y%m%d')::DATE, NULL) AS day
          FROM (SELECT event_name, transaction_id, event_date FROM flat_events
                UNION ALL SELECT event_name, transaction_id, event_date FROM flat_intraday)
          WHERE event_name = 'purchase'
          UNION ALL BY NAME
          SELECT c.order_id AS id, false AS is_purchase, (received_at AT TIME ZONE 'UTC')::DATE AS day,
                 updated_at_utc, update_id, c.financial_status AS status
          FROM checked_updates c JOIN order_updates USING (update_id)
          WHERE problem IS NULL)
    WHERE day IS NOT NULL AND id NOT IN ('', '(not set)')
), modes AS (
    SELECT id, today,
           CASE WHEN NOT bool_or(is_purchase) THEN 'FM-01'
                WHEN bool_and(is_purchase) THEN 'FM-05'
                WHEN first(status ORDER BY is_purchase, updated_at_utc DESC, update_id DESC)
                     IN ('voided', 'refunded', 'cancelled') THEN 'FM-03'
                ELSE 'verified'
           END AS mode
    FROM (SELECT DISTINCT id, day AS today FROM news) JOIN news USING (id)
    WHERE day <= today
    GROUP BY id, today
)
SELECT a.id AS transaction_id, a.today AS opened_on, a.mode,
       min(b.today) AS closed_on, arg_min(b.mode, b.today) AS closed_as,
       (ifnull(closed_on, (SELECT max(day) FROM news)) - opened_on)::INT AS age_days
FROM (SELECT * FROM modes QUALIFY mode IS DISTINCT FROM lag(mode) OVER (PARTITION BY id ORDER BY today)) a
LEFT JOIN modes b ON a.id = b.id AND b.today > a.today AND b.mode <> a.mode
WHERE a.mode <> 'verified'
GROUP BY 1, 2, 3
