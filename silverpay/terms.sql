-- Terms that the statements share. "early" means as of the first run, on 2024-10-01.
WITH
lines AS (
    SELECT * FROM payroll_details
    QUALIFY row_number() OVER (PARTITION BY payroll_detail_id ORDER BY row_version DESC) = 1
),
payments AS (
    SELECT * FROM other_payments
    QUALIFY row_number() OVER (PARTITION BY other_payment_id ORDER BY row_version DESC) = 1
),
cards AS (
    SELECT * FROM timecards
    QUALIFY row_number() OVER (PARTITION BY timecard_id ORDER BY row_version DESC) = 1
),
early_lines AS (
    SELECT * FROM payroll_details WHERE landed_at < TIMESTAMP '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY payroll_detail_id ORDER BY row_version DESC) = 1
),
early_payments AS (
    SELECT * FROM other_payments WHERE landed_at < TIMESTAMP '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY other_payment_id ORDER BY row_version DESC) = 1
),
early_cards AS (
    SELECT * FROM timecards WHERE landed_at < TIMESTAMP '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY timecard_id ORDER BY row_version DESC) = 1
),
live_lines AS (SELECT * FROM lines WHERE is_deleted IS NOT TRUE),
live_payments AS (SELECT * FROM payments WHERE is_deleted IS NOT TRUE),
lines_by_run AS (SELECT 1 AS run, * FROM early_lines UNION ALL SELECT 2, * FROM lines),
payments_by_run AS (SELECT 1 AS run, * FROM early_payments UNION ALL SELECT 2, * FROM payments),
entries_by_run AS (
    SELECT run, 0::SMALLINT AS pay_bill_type, payroll_detail_id AS source_id,
           round(amount, 2)::DECIMAL(18, 2) AS amount, processed_at,
           exclude_from_pay_bill AS held_back, line_item_type_id AS type_id,
           CASE WHEN record_type IN (1, 2) THEN 'pay' WHEN record_type = 3 THEN 'bill' END AS side,
           timecard_id, shift_date, created_at, is_contra_revenue, is_deleted, is_reportable,
           test_flag
    FROM lines_by_run
    UNION ALL
    SELECT run, 1::SMALLINT, other_payment_id, round(pay_amount, 2)::DECIMAL(18, 2),
           pay_processed_at, bill_hold, payment_type_id, 'pay',
           timecard_id, shift_date, created_at, is_contra_revenue, is_deleted, is_reportable,
           test_flag
    FROM payments_by_run WHERE pay_amount IS NOT NULL
    UNION ALL
    SELECT run, 2::SMALLINT, other_payment_id, round(bill_amount, 2)::DECIMAL(18, 2),
           bill_processed_at, bill_hold, payment_type_id, 'bill',
           timecard_id, shift_date, created_at, is_contra_revenue, is_deleted, is_reportable,
           test_flag
    FROM payments_by_run WHERE bill_amount IS NOT NULL
),
early_entries AS (SELECT * EXCLUDE (run) FROM entries_by_run WHERE run = 1),
entries AS (SELECT * EXCLUDE (run) FROM entries_by_run WHERE run = 2),
live_entries AS (SELECT * FROM entries WHERE is_deleted IS NOT TRUE),
live_records AS (
    SELECT true AS is_line, timecard_id, adjusted_timecard_id, shift_date,
           CASE WHEN record_type IN (1, 2) THEN round(amount, 2) END AS pay,
           CASE WHEN record_type = 3 THEN round(amount, 2) END AS bill,
           CASE WHEN record_type IN (1, 2) THEN round(quantity, 2) END AS paid_hours
    FROM live_lines
    UNION ALL
    SELECT false, timecard_id, adjusted_timecard_id, shift_date,
           round(pay_amount, 2), round(bill_amount, 2), NULL
    FROM live_payments
),
weeks AS (
    SELECT *, from_ts::DATE AS from_date, to_ts::DATE AS to_date
    FROM work_week_dates WHERE COLUMNS(*) IS NOT NULL
),
active_statuses AS (SELECT id AS status_id, status_name FROM timecard_statuses WHERE active),
statuses AS (
    SELECT 1 AS status_type, id AS source_status_id, status_name, landed_at
    FROM timecard_statuses WHERE active
    UNION ALL SELECT 2, * FROM expense_statuses
    UNION ALL SELECT 3, * FROM invoice_statuses
    UNION ALL SELECT 4, * FROM reverse_invoice_statuses
    UNION ALL
    SELECT 5, *, TIMESTAMP '-infinity'
    FROM (VALUES (0, 'Unapproved'), (1, 'Approved'), (2, 'No Status'))
),
written_comments AS (
    SELECT * FROM (
        SELECT 'line' AS source, payroll_detail_id AS source_id, comments, landed_at
        FROM payroll_details
        UNION ALL
        SELECT 'payment', other_payment_id, comments, landed_at FROM other_payments
    )
    WHERE replace(comments, ' ', '') <> ''
),
usable_comments AS (SELECT * FROM written_comments WHERE length(comments) <= 888)
