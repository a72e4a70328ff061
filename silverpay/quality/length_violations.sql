WITH texts (table_name, source_id, column_name, text) AS (
    SELECT 'payroll_details', payroll_detail_id, name, value
    FROM (UNPIVOT payroll_details ON comments, processed_by)
    UNION ALL SELECT 'other_payments', other_payment_id, name, value
    FROM (UNPIVOT other_payments ON comments, processed_by)
    UNION ALL SELECT 'line_item_types', line_item_type_id, name, value
    FROM (UNPIVOT line_item_types
          ON description, bill_category, pay_category, payroll_code, locums_payroll_code)
    UNION ALL SELECT 'payment_types', payment_type_id, name, value
    FROM (UNPIVOT payment_types
          ON description, bill_category, pay_category, payroll_code, locums_payroll_code,
             contract_subtype, contract_subtype_code, external_name)
    UNION ALL SELECT 'timecard_statuses', id, 'status_name', status_name FROM timecard_statuses
    UNION ALL SELECT 'expense_statuses', expense_status_id, 'expense_status_name',
                     expense_status_name FROM expense_statuses
    UNION ALL SELECT 'invoice_statuses', id, 'invoice_status_name', invoice_status_name
    FROM invoice_statuses
    UNION ALL SELECT 'reverse_invoice_statuses', id, 'reverse_status_name', reverse_status_name
    FROM reverse_invoice_statuses
),
limited AS (
    SELECT *, CASE WHEN column_name = 'comments' THEN 888
                   WHEN column_name = 'processed_by' THEN 450
                   WHEN column_name = 'description' THEN 100
                   WHEN column_name LIKE '%code' THEN 20
                   ELSE 50 END AS length_limit
    FROM texts
)
SELECT table_name, column_name, source_id, length_limit, max(length(text))::INT AS max_length,
       count(*) AS bad_rows, max(length(rtrim(text, ' '))) <= length_limit AS fits_trimmed
FROM limited
WHERE length(text) > length_limit
GROUP BY table_name, column_name, source_id, length_limit
