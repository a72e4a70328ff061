WITH orphans (table_name, column_name, missing_id, landed_at) AS (
    SELECT 'payroll_details', 'timecard_id', timecard_id, landed_at FROM lines
    WHERE timecard_id NOT IN (SELECT timecard_id FROM timecards)
    UNION ALL
    SELECT 'payroll_details', 'adjusted_timecard_id', adjusted_timecard_id, landed_at FROM lines
    WHERE adjusted_timecard_id NOT IN (SELECT timecard_id FROM timecards)
    UNION ALL
    SELECT 'payroll_details', 'line_item_type_id', line_item_type_id, landed_at FROM lines
    WHERE line_item_type_id NOT IN (SELECT line_item_type_id FROM line_item_types)
    UNION ALL
    SELECT 'payroll_details', 'status_id', status_id, landed_at FROM lines
    WHERE record_type = 3 AND status_id NOT IN (SELECT id FROM invoice_statuses)
       OR record_type = 2 AND status_id NOT IN (SELECT id FROM reverse_invoice_statuses)
    UNION ALL
    SELECT 'other_payments', 'timecard_id', timecard_id, landed_at FROM payments
    WHERE timecard_id NOT IN (SELECT timecard_id FROM timecards)
    UNION ALL
    SELECT 'other_payments', 'adjusted_timecard_id', adjusted_timecard_id, landed_at FROM payments
    WHERE adjusted_timecard_id NOT IN (SELECT timecard_id FROM timecards)
    UNION ALL
    SELECT 'other_payments', 'payment_type_id', payment_type_id, landed_at FROM payments
    WHERE payment_type_id NOT IN (SELECT payment_type_id FROM payment_types)
    UNION ALL
    SELECT 'other_payments', 'expense_status_id', expense_status_id, landed_at FROM payments
    WHERE expense_status_id NOT IN (SELECT expense_status_id FROM expense_statuses)
    UNION ALL
    SELECT 'other_payments', 'invoice_status_id', invoice_status_id, landed_at FROM payments
    WHERE invoice_status_id NOT IN (SELECT id FROM invoice_statuses)
    UNION ALL
    SELECT 'timecards', 'facility_id', facility_id, landed_at FROM cards
    WHERE facility_id NOT IN (SELECT facility_id FROM facilities)
    UNION ALL
    SELECT 'timecards', 'week_id', week_id, landed_at FROM cards
    WHERE week_id NOT IN (SELECT week_id FROM work_week_dates)
    UNION ALL
    SELECT 'timecards', 'status_id', status_id, landed_at FROM cards
    WHERE status_id NOT IN (SELECT id FROM timecard_statuses WHERE active)
)
SELECT table_name, column_name, missing_id, count(*) AS records, min(landed_at) AS first_landed_at
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
