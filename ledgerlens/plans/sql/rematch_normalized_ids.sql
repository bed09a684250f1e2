WITH unmatched AS (
    SELECT mode, coalesce(transaction_id, order_id) AS id, count(*) AS n,
           translate(regexp_replace(id, '^[ \t\r\n]*#?|[ \t\r\n]+$', '', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normalized_id
    FROM reconciled
    GROUP BY mode, id
)
SELECT p.id AS transaction_id, o.id AS order_id, normalized_id, p.n AS purchase_rows, o.n AS order_rows
FROM unmatched p JOIN unmatched o USING (normalized_id)
WHERE p.mode = 'FM-05' AND o.mode = 'FM-01' AND normalized_id <> ''
