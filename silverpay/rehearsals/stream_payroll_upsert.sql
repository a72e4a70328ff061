SELECT payroll_detail_id, row_version, timecard_id, record_type, shift_date,
       created_at::DATE AS bronze_created_date, round(quantity, 2)::DECIMAL(18, 2) AS quantity,
       round(amount, 2)::DECIMAL(18, 2) AS amount, processed_at, is_deleted
FROM lines
