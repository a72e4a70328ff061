WITH coded (pay_bill_type, record_type, status_type, status_id, amount, processed_at) AS (
    SELECT 0, record_type, CASE record_type WHEN 3 THEN 3 WHEN 2 THEN 4 ELSE 5 END,
           if(record_type IN (2, 3), status_id, coalesce(is_approved::INT, 2)), amount, processed_at
    FROM live_lines
    UNION ALL
    SELECT 1, 1, 2, expense_status_id, pay_amount, pay_processed_at
    FROM live_payments WHERE pay_amount IS NOT NULL
    UNION ALL
    SELECT 2, 3, 3, invoice_status_id, bill_amount, bill_processed_at
    FROM live_payments WHERE bill_amount IS NOT NULL
)
SELECT ['PayrollDetails', 'OtherPayments Pay Side', 'OtherPayments Bill Side'][pay_bill_type + 1]
           AS type_name,
       record_type,
       ['Payroll', 'Reverse Invoice', 'Invoice', 'Intercompany Payroll', 'Intercompany Billing',
        'Non-Intercompany'][greatest(record_type, 0)] AS record_type_name,
       ['TimeCard', 'Expenses', 'Invoice', 'Reverse Invoice', 'Manual'][s.status_type]
           AS status_type_name,
       source_status_id, status_name, count(*) AS entries,
       coalesce(sum(round(amount, 2)), 0)::DECIMAL(28, 2) AS amount,
       coalesce(sum(round(amount, 2)) FILTER (processed_at IS NULL), 0)::DECIMAL(28, 2)
           AS unprocessed_amount
FROM coded c LEFT JOIN statuses s ON s.status_type = c.status_type AND source_status_id = status_id
GROUP BY ALL
