WITH days AS (
    SELECT timecard_id, shift_date, facility_id,
           coalesce(sum(round(quantity, 2)) FILTER (l.record_type IN (1, 2)), 0)::DECIMAL(28, 2)
               AS paid_hours,
           coalesce(sum(round(quantity, 2)) FILTER (l.record_type = 3), 0)::DECIMAL(28, 2)
               AS billed_hours
    FROM live_lines l JOIN cards c USING (timecard_id)
    WHERE c.record_type = 6 AND shift_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (paid_hours - billed_hours)::DECIMAL(28, 2) AS unbilled_hours
FROM days
WHERE paid_hours <> billed_hours
