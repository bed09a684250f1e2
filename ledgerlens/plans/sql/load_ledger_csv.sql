WITH split AS (
    SELECT file_name, line_no,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){5}') AS well_formed,
           [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS cells
    FROM ledger_csv_lines
    WHERE line_no <> 1 AND line_text <> ''
), checked AS (
    SELECT *,
           CASE WHEN NOT well_formed THEN 'shape'
                WHEN NOT regexp_full_match(cells[2], '-?\d{1,16}(\.\d{1,2})?') THEN 'price'
                WHEN cells[4] IS NOT NULL AND try_cast(cells[4] AS TIMESTAMPTZ) IS NULL
                  OR NOT regexp_full_match(
                         cells[4], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?[+-]\d\d:[0-5]\d')
                    THEN 'time'
                WHEN lower(cells[5]) NOT IN ('true', 'false') THEN 'flag'
           END AS problem,
           if(problem IS NULL, cells, NULL) AS fields
    FROM split
)
SELECT file_name, line_no, fields[1] AS order_id, fields[2]::DECIMAL(18, 2) AS total_price,
       fields[3] AS financial_status, fields[4]::TIMESTAMPTZ AT TIME ZONE 'UTC' AS created_at_utc,
       fields[5]::BOOLEAN AS has_ga4_match, problem
FROM checked
