SELECT *, 0::BIGINT AS rows_added
FROM (VALUES
    ('types', 3, 3),
    ('record_types', 6, 6),
    ('status_types', 5, 2),
    ('statuses', (SELECT count(*) FROM statuses), 4),
    ('work_weeks', (SELECT count(*) FROM weeks), 9),
    ('comments', (SELECT count(DISTINCT comments) FROM usable_comments), 3),
    ('facilities', (SELECT count(*) FROM facilities), 6),
    ('line_types', 0, 18),
    ('spine', 0, 3),
    ('timecards', 0, 14),
    ('payroll_details', 0, 28),
    ('other_payments_pay', 0, 23),
    ('other_payments_bill', 0, 23),
    ('pay_details', 0, 4)
) sizes (table_name, row_count, column_count)
