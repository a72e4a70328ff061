WITH delivered AS (
    SELECT 'payroll_details' AS table_name, payroll_detail_id AS source_id, row_version, landed_at
    FROM payroll_details
    UNION ALL SELECT 'other_payments', other_payment_id, row_version, landed_at FROM other_payments
    UNION ALL SELECT 'timecards', timecard_id, row_version, landed_at FROM timecards
)
SELECT table_name, source_id, count(*) AS row_count, count(DISTINCT row_version) AS version_count,
       row_count - version_count AS extra_copies,
       bool_or(EXISTS (
           FROM delivered later
           WHERE later.table_name = d.table_name AND later.source_id = d.source_id
             AND later.row_version > d.row_version AND later.landed_at < d.landed_at
       )) AS out_of_order
FROM delivered d
GROUP BY table_name, source_id
HAVING count(*) > 1
