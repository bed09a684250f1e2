SELECT order_id, row_number() OVER in_turn AS version, financial_status, valid_from,
       lead(valid_from) OVER in_turn AS valid_to, updates
FROM (SELECT order_id, financial_status, min(turn) AS first_turn, min(updated_at_utc) AS valid_from,
             count(*) AS updates
      FROM (SELECT *,
                   row_number() OVER (PARTITION BY order_id ORDER BY updated_at_utc, update_id) AS turn,
                   row_number() OVER (PARTITION BY order_id, financial_status
                                      ORDER BY updated_at_utc, update_id) AS turn_in_status
            FROM checked_updates
            WHERE problem IS NULL)
      GROUP BY order_id, financial_status, turn - turn_in_status)
WINDOW in_turn AS (PARTITION BY order_id ORDER BY first_turn)
