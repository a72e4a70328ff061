WITH days AS (
    SELECT contract_id, l.record_type, line_item_type_id, shift_date,
           max(round(rate, 2))::DECIMAL(18, 2) AS new_rate
    FROM live_lines l JOIN cards USING (timecard_id)
    WHERE l.record_type IN (1, 2, 3) AND line_item_type_id IS NOT NULL AND shift_date IS NOT NULL
      AND rate IS NOT NULL AND contract_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(shift_date) OVER series AS previous_date, lag(new_rate) OVER series AS previous_rate
FROM days
WINDOW series AS (PARTITION BY contract_id, record_type, line_item_type_id ORDER BY shift_date)
QUALIFY new_rate <> previous_rate
