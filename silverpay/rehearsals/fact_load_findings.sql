WITH upserted (run, pay_bill_type, source_id, processed_by, comments) AS (
    SELECT run, 0::SMALLINT, payroll_detail_id, processed_by, comments FROM lines_by_run
    UNION ALL
    SELECT run, 1::SMALLINT, other_payment_id, processed_by, comments
    FROM payments_by_run WHERE pay_amount IS NOT NULL
    UNION ALL
    SELECT run, 2::SMALLINT, other_payment_id, processed_by, comments
    FROM payments_by_run WHERE bill_amount IS NOT NULL
),
measured AS (
    SELECT *, 'processed_by' AS column_name, 450 AS allowed, length(processed_by) AS given,
           given AS kept
    FROM upserted
    UNION ALL
    SELECT *, 'comments', 888, if(replace(comments, ' ', '') = '', NULL, length(comments)) AS given,
           if(given > 888, NULL, given)
    FROM upserted
)
SELECT pay_bill_type, source_id, column_name,
       min(run) FILTER (given > allowed) AS found_in_run,
       (arg_min(given, run) FILTER (given > allowed))::INT AS found_length,
       arg_max_null(kept, run)::INT AS stored_length
FROM measured
GROUP BY pay_bill_type, source_id, column_name
HAVING found_in_run IS NOT NULL
