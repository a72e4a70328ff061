WITH placed AS (
    SELECT clinician_id, timecard_id, pay_category, round(quantity, 2) AS hours,
           (SELECT min(w.week_id) FROM weeks w WHERE shift_date BETWEEN from_date AND to_date)
               AS week_id
    FROM live_lines l
    JOIN cards USING (timecard_id)
    LEFT JOIN line_item_types USING (line_item_type_id)
    WHERE l.record_type IN (1, 2) AND clinician_id IS NOT NULL
)
SELECT clinician_id, week_id,
       (sum(hours) FILTER (pay_category = 'Regular'))::DECIMAL(28, 2) AS regular_hours,
       coalesce(sum(hours) FILTER (pay_category = 'Overtime'), 0)::DECIMAL(28, 2) AS overtime_hours,
       (regular_hours - 40)::DECIMAL(28, 2) AS excess_hours,
       count(DISTINCT timecard_id) AS timecard_count
FROM placed
WHERE week_id IS NOT NULL
GROUP BY clinician_id, week_id
HAVING regular_hours > 40
