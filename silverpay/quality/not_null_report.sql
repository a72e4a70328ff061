WITH filled (table_name, row_count, column_name, value_count) AS (
    SELECT 'work_week_dates', *
    FROM (UNPIVOT (SELECT count(*) n, count(COLUMNS(*)) FROM work_week_dates) ON * EXCLUDE (n))
    UNION ALL SELECT 'line_item_types', *
    FROM (UNPIVOT (SELECT count(*) n, count(COLUMNS(*)) FROM line_item_types) ON * EXCLUDE (n))
    UNION ALL SELECT 'payment_types', *
    FROM (UNPIVOT (SELECT count(*) n, count(COLUMNS(*)) FROM payment_types) ON * EXCLUDE (n))
    UNION ALL SELECT 'timecards', *
    FROM (UNPIVOT (SELECT count(*) n, count(COLUMNS(*)) FROM timecards) ON * EXCLUDE (n))
    UNION ALL SELECT 'payroll_details', *
    FROM (UNPIVOT (SELECT count(*) n, count(COLUMNS(*)) FROM payroll_details) ON * EXCLUDE (n))
    UNION ALL SELECT 'other_payments', *
    FROM (UNPIVOT (SELECT count(*) n, count(COLUMNS(*)) FROM other_payments) ON * EXCLUDE (n))
)
SELECT table_name, column_name, row_count, row_count - value_count AS null_count,
       column_name IN ('description', rtrim(table_name, 's') || '_id')
           OR (table_name = 'work_week_dates' AND column_name <> 'landed_at') AS required,
       required AND null_count > 0 AS violated
FROM filled
