WITH month_ends AS (
    SELECT DISTINCT date_trunc('month', landed_at)::DATE AS as_of_month FROM payroll_details
),
known AS (
    SELECT as_of_month, date_trunc('month', shift_date)::DATE AS shift_month,
           if(record_type = 3 AND is_deleted IS NOT TRUE, round(amount, 2), 0) AS amount,
           row_number() OVER (
               PARTITION BY as_of_month, payroll_detail_id ORDER BY row_version DESC
           ) = 1 AS is_known_state
    FROM month_ends JOIN payroll_details ON landed_at < as_of_month + INTERVAL 1 MONTH
),
totals AS (
    SELECT shift_month, as_of_month,
           coalesce(sum(amount) FILTER (is_known_state), 0)::DECIMAL(28, 2) AS known_amount
    FROM known WHERE shift_month IS NOT NULL GROUP BY ALL
)
SELECT *, (known_amount - lag(known_amount, 1, 0) OVER (
           PARTITION BY shift_month ORDER BY as_of_month
       ))::DECIMAL(28, 2) AS restated_by
FROM totals
QUALIFY restated_by <> 0
