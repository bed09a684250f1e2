-- Each order message once, typed. A time is valid if formatting it gives the same text again.
SELECT update_id, order_id,
       if(regexp_full_match(total_price, '-?\d{1,16}(\.\d{1,2})?'),
          try_cast(total_price AS DECIMAL(18, 2)), NULL) AS total_price,
       financial_status,
       if(strftime(created, '%Y-%m-%dT%H:%M:%SZ') = created_at AND year(created) > 0, created, NULL)
           AS created_at_utc,
       if(strftime(updated, '%Y-%m-%dT%H:%M:%SZ') = updated_at AND year(updated) > 0, updated, NULL)
           AS updated_at_utc,
       CASE WHEN order_id IS NULL THEN 'order_id'
            WHEN created_at_utc IS NULL THEN 'created_at'
            WHEN updated_at_utc IS NULL THEN 'updated_at'
       END AS problem
FROM (SELECT DISTINCT *,
             try_cast(created_at AS TIMESTAMP) AS created,
             try_cast(updated_at AS TIMESTAMP) AS updated
      FROM order_updates)
