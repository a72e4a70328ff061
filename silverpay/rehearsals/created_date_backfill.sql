WITH written AS (
    SELECT * FROM lines WHERE created_at::DATE BETWEEN DATE '2024-08-01' AND DATE '2024-10-31'
),
stored AS (
    SELECT *, true AS backfilled FROM written
    UNION ALL
    SELECT *, false FROM early_lines ANTI JOIN written USING (payroll_detail_id)
    WHERE (created_at::DATE BETWEEN DATE '2024-08-01' AND DATE '2024-10-31') IS NOT TRUE
)
SELECT payroll_detail_id, row_version, created_at::DATE AS bronze_created_date,
       round(amount, 2)::DECIMAL(18, 2) AS amount, backfilled
FROM stored
