SELECT payroll_detail_id, shift_date, count(week_id) AS matching_weeks, min(week_id) AS week_id,
       arg_min(to_date, week_id) + 1 AS processing_date
FROM lines LEFT JOIN weeks ON shift_date BETWEEN from_date AND to_date
GROUP BY payroll_detail_id, shift_date
