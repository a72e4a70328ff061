WITH dated AS (SELECT *, if(landed_at < TIMESTAMP '2024-10-01', 1, 2) AS run FROM statuses),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY run, status_type, source_status_id) AS id FROM dated
)
SELECT status_type, source_status_id, status_name, run AS added_in_run,
       if(run = 1, id, NULL) AS first_id, id AS pay_bill_status_id
FROM numbered
