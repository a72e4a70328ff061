WITH stored (table_name, source_id, is_line, type_id, status_type, source_status_id) AS (
    SELECT 'timecards', timecard_id, NULL, NULL, 1, status_id FROM early_cards
    UNION ALL
    SELECT 'payroll_details', payroll_detail_id, true, line_item_type_id,
           CASE record_type WHEN 3 THEN 3 WHEN 2 THEN 4 ELSE 5 END,
           CASE WHEN record_type IN (2, 3) THEN status_id ELSE coalesce(is_approved::INT, 2) END
    FROM early_lines
    UNION ALL
    SELECT 'other_payments_pay', other_payment_id, false, payment_type_id, 2, expense_status_id
    FROM early_payments WHERE pay_amount IS NOT NULL
    UNION ALL
    SELECT 'other_payments_bill', other_payment_id, false, payment_type_id, 3, invoice_status_id
    FROM early_payments WHERE bill_amount IS NOT NULL
),
line_types (is_line, type_id, description, type_landed_at) AS (
    SELECT true, line_item_type_id, description, landed_at FROM line_item_types
    UNION ALL SELECT false, payment_type_id, description, landed_at FROM payment_types
)
SELECT table_name, source_id, description AS line_type, status_name,
       description IS NOT NULL AND type_landed_at >= TIMESTAMP '2024-10-01' AS line_type_repaired,
       (landed_at >= TIMESTAMP '2024-10-01') IS TRUE AS status_repaired,
       TIMESTAMP '2024-10-01' AS etl_created,
       if(line_type_repaired OR status_repaired, TIMESTAMP '2025-02-01', etl_created) AS etl_modified
FROM stored
LEFT JOIN line_types USING (is_line, type_id)
LEFT JOIN statuses USING (status_type, source_status_id)
