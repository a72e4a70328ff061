WITH kinds AS (
    SELECT true AS is_line_item_type, line_item_type_id AS source_type_id, * FROM line_item_types
    UNION ALL BY NAME
    SELECT false AS is_line_item_type, payment_type_id AS source_type_id, * FROM payment_types
),
dated AS (
    SELECT *, if(landed_at < TIMESTAMP '2024-10-01', 1, 2) AS added_in_run
    FROM kinds WHERE description IS NOT NULL
)
SELECT is_line_item_type, source_type_id,
       row_number() OVER (ORDER BY added_in_run, is_line_item_type, source_type_id) AS line_type_id,
       description, bill_category, pay_category, payroll_code, locums_payroll_code, sort_order,
       is_taxable, is_billable, is_payable, contract_subtype_id, contract_subtype,
       contract_subtype_code, external_name_id, external_name, added_in_run
FROM dated
