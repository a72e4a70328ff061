WITH line_columns AS (
    SELECT payroll_detail_id, record_type, timecard_id, adjusted_timecard_id, unit_id
    FROM payroll_details
),
payment_columns AS (
    SELECT other_payment_id, timecard_id, adjusted_timecard_id, unit_id FROM other_payments
),
card_columns AS (
    SELECT timecard_id, record_type, brand_id, facility_id, clinician_id, contract_id, week_id
    FROM timecards
),
listed AS (
    SELECT 'payroll_details' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::BIGINT), []) FROM line_columns) ON *)
    UNION ALL SELECT 'other_payments', *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::BIGINT), []) FROM payment_columns) ON *)
    UNION ALL SELECT 'timecards', *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::BIGINT), []) FROM card_columns) ON *)
)
SELECT table_name, name AS column_name, list_min(value) AS min_value, list_max(value) AS max_value,
       len([v FOR v IN value IF v < if(name = 'record_type', 0, -2147483648)]) AS rows_below,
       len([v FOR v IN value IF v > if(name = 'record_type', 255, 2147483647)]) AS rows_above
FROM listed
