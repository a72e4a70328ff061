WITH items AS (
    SELECT timecard_id, payroll_code, processed_at, quantity, amount
    FROM live_lines JOIN line_item_types USING (line_item_type_id)
    WHERE record_type = 1 AND exclude_from_pay_bill IS NOT TRUE
    UNION ALL
    SELECT timecard_id, payroll_code, pay_processed_at, NULL, pay_amount
    FROM live_payments JOIN payment_types USING (payment_type_id)
),
placed AS (
    SELECT clinician_id, payroll_code, quantity, amount,
           (SELECT min(w.week_id) FROM weeks w
            WHERE processed_at::DATE BETWEEN from_date AND to_date) AS pull_week_id
    FROM items JOIN cards USING (timecard_id)
    WHERE amount IS NOT NULL
)
SELECT pull_week_id, clinician_id, payroll_code, count(*) AS item_count,
       coalesce(sum(round(quantity, 2)), 0)::DECIMAL(28, 2) AS hours,
       sum(round(amount, 2))::DECIMAL(28, 2) AS amount
FROM placed
WHERE pull_week_id IS NOT NULL AND clinician_id IS NOT NULL AND payroll_code IS NOT NULL
GROUP BY pull_week_id, clinician_id, payroll_code
