SELECT payroll_detail_id, timecard_id,
       row_number() OVER (
           PARTITION BY timecard_id
           ORDER BY record_type NULLS FIRST, processed_at NULLS FIRST, payroll_detail_id
       ) AS line_number,
       record_type, processed_at, shift_date, round(quantity, 2)::DECIMAL(18, 2) AS quantity,
       round(amount, 2)::DECIMAL(18, 2) AS amount, is_deleted
FROM lines
WHERE timecard_id IN (SELECT timecard_id FROM timecards WHERE landed_at >= TIMESTAMP '2025-01-01')
