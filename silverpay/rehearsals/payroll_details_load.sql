SELECT payroll_detail_id, 0::SMALLINT AS pay_bill_type, timecard_id, record_type, shift_date,
       created_at::DATE AS bronze_created_date,
       ((epoch_us(shift_start::TIME) + 500000) // 1000000 % 86400)::INT AS start_seconds,
       ((epoch_us(shift_end::TIME) + 500000) // 1000000 % 86400)::INT AS end_seconds,
       round(quantity, 2)::DECIMAL(18, 2) AS quantity, round(lunch, 2)::DECIMAL(18, 2) AS lunch,
       round(rate, 2)::DECIMAL(18, 2) AS rate, round(amount, 2)::DECIMAL(18, 2) AS amount,
       processed_at, is_deleted, description AS line_type,
       CASE WHEN record_type = 3 THEN invoice_status_name
            WHEN record_type = 2 THEN reverse_status_name
            WHEN is_approved IS NULL THEN 'No Status'
            ELSE if(is_approved, 'Approved', 'Unapproved') END AS status_name,
       if(replace(comments, ' ', '') <> '' AND length(comments) <= 888, comments, NULL) AS comments
FROM lines
LEFT JOIN line_item_types USING (line_item_type_id)
LEFT JOIN invoice_statuses i ON i.id = status_id
LEFT JOIN reverse_invoice_statuses r ON r.id = status_id
