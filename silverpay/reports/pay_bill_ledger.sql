WITH kinds AS (
    SELECT true AS is_line, line_item_type_id AS id, description, pay_category, bill_category
    FROM line_item_types
    UNION ALL
    SELECT false, payment_type_id, description, pay_category, bill_category FROM payment_types
)
SELECT pay_bill_type, source_id, side, amount, shift_date, timecard_id, description AS line_type,
       CASE side WHEN 'pay' THEN pay_category WHEN 'bill' THEN bill_category END AS category,
       clinician_id, facility_id,
       CASE WHEN record_type IN (4, 5, 6) THEN record_type <> 6 END AS is_intercompany,
       facility_name
FROM entries
LEFT JOIN kinds ON id = type_id AND is_line = (pay_bill_type = 0) AND description IS NOT NULL
LEFT JOIN cards USING (timecard_id)
LEFT JOIN facilities USING (facility_id)
