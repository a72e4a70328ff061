WITH items AS (
    SELECT timecard_id, round(amount, 2) AS amount, processed_at, quarter(processed_at) AS part
    FROM live_lines WHERE record_type = 1
    UNION ALL
    SELECT timecard_id, round(pay_amount, 2), pay_processed_at,
           if(is_taxable IS FALSE, 0, quarter(pay_processed_at))
    FROM live_payments LEFT JOIN payment_types USING (payment_type_id)
)
SELECT clinician_id, year(processed_at)::INT AS pay_year,
       sum(if(part = 1, amount, 0))::DECIMAL(28, 2) AS taxable_q1,
       sum(if(part = 2, amount, 0))::DECIMAL(28, 2) AS taxable_q2,
       sum(if(part = 3, amount, 0))::DECIMAL(28, 2) AS taxable_q3,
       sum(if(part = 4, amount, 0))::DECIMAL(28, 2) AS taxable_q4,
       sum(if(part = 0, amount, 0))::DECIMAL(28, 2) AS untaxed,
       sum(amount)::DECIMAL(28, 2) AS total
FROM items JOIN cards USING (timecard_id)
WHERE amount IS NOT NULL AND processed_at IS NOT NULL AND clinician_id IS NOT NULL
GROUP BY ALL
