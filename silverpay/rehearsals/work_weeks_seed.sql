SELECT week_id, work_year, week_number, from_date, to_date, from_date AS payroll_from_date,
       to_date AS payroll_to_date, to_date + 1 AS processing_date, is_biweekly_regular
FROM weeks
