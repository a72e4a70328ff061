WITH upserted AS (
    SELECT * EXCLUDE (
        row_version, changed_at, landed_at, bill_amount, invoice_status_id, bill_processed_at, run
    ), if(run = 1, TIMESTAMP '2024-10-01', TIMESTAMP '2025-02-01') AS clock
    FROM payments_by_run WHERE pay_amount IS NOT NULL
),
states AS (SELECT * EXCLUDE (clock), min(clock) AS since FROM upserted GROUP BY ALL)
SELECT other_payment_id, 1::SMALLINT AS pay_bill_type, timecard_id, shift_date,
       created_at::DATE AS bronze_created_date, round(pay_amount, 2)::DECIMAL(18, 2) AS amount,
       pay_processed_at AS processed_at, description AS line_type,
       expense_status_name AS status_name, bill_hold, is_deleted,
       min(since) OVER (PARTITION BY other_payment_id) AS etl_created, since AS etl_modified
FROM states
LEFT JOIN payment_types USING (payment_type_id)
LEFT JOIN expense_statuses USING (expense_status_id)
QUALIFY since = max(since) OVER (PARTITION BY other_payment_id)
