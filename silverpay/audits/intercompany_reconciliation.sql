WITH contract_weeks AS (
    SELECT contract_id, week_start,
           count(DISTINCT timecard_id) FILTER (c.record_type = 4) AS pay_cards,
           count(DISTINCT timecard_id) FILTER (c.record_type = 5) AS bill_cards,
           coalesce(sum(round(quantity, 2)) FILTER (c.record_type = 4 AND l.record_type IN (1, 2)),
                    0)::DECIMAL(28, 2) AS paid_hours,
           coalesce(sum(round(quantity, 2)) FILTER (c.record_type = 5 AND l.record_type = 3),
                    0)::DECIMAL(28, 2) AS billed_hours
    FROM cards c LEFT JOIN live_lines l USING (timecard_id)
    WHERE c.record_type IN (4, 5) AND contract_id IS NOT NULL AND week_start IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN pay_cards = 0 THEN 'no_pay_card'
               WHEN bill_cards = 0 THEN 'no_bill_card'
               WHEN paid_hours <> billed_hours THEN 'hours_differ'
               ELSE 'matched' END AS outcome
FROM contract_weeks
