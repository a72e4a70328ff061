WITH landings (table_name, landed_at) AS (
    SELECT 'statuses', landed_at FROM statuses
    UNION ALL SELECT 'work_weeks', landed_at FROM weeks
    UNION ALL SELECT 'line_types', landed_at FROM line_item_types WHERE description IS NOT NULL
    UNION ALL SELECT 'line_types', landed_at FROM payment_types WHERE description IS NOT NULL
    UNION ALL SELECT 'comments', min(landed_at) FROM usable_comments GROUP BY comments
    UNION ALL SELECT 'timecards', min(landed_at) FROM timecards GROUP BY timecard_id
),
stored (table_name, run) AS (
    SELECT table_name, if(landed_at < TIMESTAMP '2024-10-01', 1, 2) FROM landings
    UNION ALL
    SELECT unnest([
               ['payroll_details', 'other_payments_pay', 'other_payments_bill'][pay_bill_type + 1],
               'spine',
               'pay_details'
           ]), min(run)
    FROM entries_by_run GROUP BY pay_bill_type, source_id
)
SELECT table_name, count(*) FILTER (run = 1) AS rows_first, count(run) AS rows_final
FROM unnest([
    'statuses', 'work_weeks', 'line_types', 'comments', 'timecards', 'payroll_details',
    'other_payments_pay', 'other_payments_bill', 'spine', 'pay_details'
]) refreshed (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
