SELECT DISTINCT transaction_id, count(*) OVER (PARTITION BY transaction_id) AS fire_count
FROM purchases
QUALIFY fire_count > 1
