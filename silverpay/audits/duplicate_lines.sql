SELECT payroll_detail_id, min(payroll_detail_id) OVER twins AS original_id,
       count(*) OVER twins AS set_size, timecard_id, shift_date, amount
FROM live_lines
WHERE timecard_id IS NOT NULL AND shift_date IS NOT NULL AND amount IS NOT NULL
WINDOW twins AS (
    PARTITION BY timecard_id, shift_date, amount, record_type, line_item_type_id, shift_start,
                 shift_end, quantity
)
QUALIFY payroll_detail_id > original_id
