WITH numbered AS (
    SELECT pay_bill_type, source_id, min(run) AS added_in_run,
           row_number() OVER (ORDER BY min(run), pay_bill_type, source_id) AS id
    FROM entries_by_run GROUP BY pay_bill_type, source_id
)
SELECT * EXCLUDE (id), if(added_in_run = 1, id, NULL) AS first_id, id AS pay_bill_id FROM numbered
