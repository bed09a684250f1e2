-- The most recent valid message of each order.
SELECT *, ifnull(financial_status IN ('voided', 'refunded', 'cancelled'), false) AS reversed
FROM checked_updates
WHERE problem IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at_utc DESC, update_id DESC) = 1
