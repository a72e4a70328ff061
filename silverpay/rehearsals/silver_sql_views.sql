WITH upserted AS (
    SELECT 1 AS run, * FROM other_payments WHERE date_trunc('month', landed_at) <> DATE '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY other_payment_id ORDER BY row_version DESC) = 1
    UNION ALL SELECT 2, * FROM payments
),
facts (table_name, amount) AS (
    SELECT 'payroll_details', amount FROM lines
    UNION ALL
    SELECT 'other_payments_pay', arg_max(pay_amount, run)
    FROM upserted WHERE pay_amount IS NOT NULL GROUP BY other_payment_id
    UNION ALL
    SELECT 'other_payments_bill', arg_max(bill_amount, run)
    FROM upserted WHERE bill_amount IS NOT NULL GROUP BY other_payment_id
),
others (table_name, row_count) AS (
    VALUES ('types', 3::BIGINT), ('record_types', 6), ('status_types', 5)
    UNION ALL SELECT 'spine', count(*) FROM facts
    UNION ALL SELECT 'pay_details', count(*) FROM facts
    UNION ALL SELECT 'timecards', count(*) FROM cards
    UNION ALL SELECT 'facilities', count(*) FROM facilities
    UNION ALL SELECT 'statuses', count(*) FROM statuses
    UNION ALL SELECT 'work_weeks', count(*) FROM weeks
    UNION ALL SELECT 'comments', count(DISTINCT comments) FROM usable_comments
    UNION ALL
    SELECT 'line_types', count(description) + (SELECT count(description) FROM payment_types)
    FROM line_item_types
)
SELECT name AS table_name, count(facts.table_name) AS row_count,
       coalesce(sum(round(amount, 2)), 0)::DECIMAL(28, 2) AS amount
FROM unnest(['payroll_details', 'other_payments_pay', 'other_payments_bill']) named (name)
LEFT JOIN facts ON facts.table_name = name
GROUP BY name
UNION ALL SELECT *, NULL FROM others
