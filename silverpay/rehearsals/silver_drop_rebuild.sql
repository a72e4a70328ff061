WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run ORDER BY pay_bill_type, source_id) AS id
    FROM entries_by_run
)
SELECT pay_bill_type, source_id, max(id) FILTER (run = 1) AS old_id,
       max(id) FILTER (run = 2) AS new_id
FROM numbered
GROUP BY pay_bill_type, source_id
