WITH first_runs AS (
    SELECT * FROM payroll_details WHERE processed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payroll_detail_id ORDER BY row_version) = 1
)
SELECT payroll_detail_id, f.processed_at AS first_processed_at,
       round(if(f.is_deleted, 0, coalesce(f.amount, 0)), 2)::DECIMAL(18, 2) AS processed_amount,
       round(if(l.is_deleted, 0, coalesce(l.amount, 0)), 2)::DECIMAL(18, 2) AS current_amount,
       (current_amount - processed_amount)::DECIMAL(19, 2) AS difference,
       coalesce(l.processed_at > f.processed_at, false) AS reprocessed
FROM first_runs f JOIN lines l USING (payroll_detail_id)
WHERE difference <> 0
