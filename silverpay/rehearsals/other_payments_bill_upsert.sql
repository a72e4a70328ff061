WITH upserted AS (
    SELECT * EXCLUDE (
        row_version, changed_at, landed_at, pay_amount, expense_status_id, pay_processed_at, run
    ), if(run = 1, TIMESTAMP '2024-10-01', TIMESTAMP '2025-02-01') AS clock
    FROM payments_by_run WHERE bill_amount IS NOT NULL
),
states AS (SELECT * EXCLUDE (clock), min(clock) AS since FROM upserted GROUP BY ALL)
SELECT other_payment_id, 2::SMALLINT AS pay_bill_type, timecard_id, shift_date,
       created_at::DATE AS bronze_created_date, round(bill_amount, 2)::DECIMAL(18, 2) AS amount,
       bill_processed_at AS processed_at, description AS line_type,
       invoice_status_name AS status_name, bill_hold, is_deleted,
       min(since) OVER (PARTITION BY other_payment_id) AS etl_created, since AS etl_modified
FROM states
LEFT JOIN payment_types USING (payment_type_id)
LEFT JOIN invoice_statuses ON id = invoice_status_id
QUALIFY since = max(since) OVER (PARTITION BY other_payment_id)
