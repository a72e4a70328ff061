WITH same AS (
    SELECT * EXCLUDE (row_version, changed_at, landed_at) FROM lines
    INTERSECT
    SELECT * EXCLUDE (row_version, changed_at, landed_at) FROM early_lines
),
judged AS (
    SELECT *, CASE WHEN payroll_detail_id IN (SELECT payroll_detail_id FROM same) THEN 'unchanged'
                   WHEN payroll_detail_id IN (SELECT payroll_detail_id FROM early_lines)
                       THEN 'updated'
                   ELSE 'inserted' END AS outcome
    FROM lines
)
SELECT payroll_detail_id, outcome, timecard_id, shift_date, processed_at, is_deleted,
       round(quantity, 2)::DECIMAL(18, 2) AS quantity, round(amount, 2)::DECIMAL(18, 2) AS amount,
       if(outcome = 'inserted', TIMESTAMP '2025-02-01', TIMESTAMP '2024-10-01') AS etl_created,
       if(outcome = 'unchanged', TIMESTAMP '2024-10-01', TIMESTAMP '2025-02-01') AS etl_modified
FROM judged
