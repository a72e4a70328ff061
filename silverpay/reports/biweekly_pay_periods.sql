WITH dated AS (
    SELECT clinician_id, quantity, amount, is_early_pay,
           (SELECT min(to_date + 1) FROM weeks WHERE is_biweekly_regular AND to_date >= shift_date)
               AS pay_date
    FROM live_lines l JOIN cards USING (timecard_id)
    WHERE l.record_type = 1 AND shift_date IS NOT NULL AND clinician_id IS NOT NULL
)
SELECT clinician_id, pay_date, count(*) AS line_count,
       coalesce(sum(round(quantity, 2)), 0)::DECIMAL(28, 2) AS hours,
       coalesce(sum(round(amount, 2)) FILTER (is_early_pay), 0)::DECIMAL(28, 2) AS early_pay,
       coalesce(sum(round(amount, 2)) FILTER (is_early_pay IS NOT TRUE), 0)::DECIMAL(28, 2)
           AS regular_pay
FROM dated
GROUP BY ALL
