WITH numbered AS (
    SELECT pay_bill_type, source_id, min(run) = 1 AS was_loaded,
           row_number() OVER (ORDER BY min(run), pay_bill_type, source_id) AS id
    FROM entries_by_run GROUP BY pay_bill_type, source_id
)
SELECT pay_bill_type, source_id, amount, was_loaded, if(was_loaded, id, NULL) AS first_id,
       id AS pay_bill_id, TIMESTAMP '2025-02-01' AS etl_created
FROM entries JOIN numbered USING (pay_bill_type, source_id)
