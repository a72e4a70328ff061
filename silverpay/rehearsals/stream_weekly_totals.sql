WITH placed AS (
    SELECT *, (SELECT min(week_id) FROM weeks WHERE shift_date BETWEEN from_date AND to_date)
                  AS week_id
    FROM live_lines WHERE record_type IN (1, 2, 3)
)
SELECT week_id, record_type, count(*) AS line_count,
       coalesce(sum(round(quantity, 2)), 0)::DECIMAL(28, 2) AS hours,
       coalesce(sum(round(amount, 2)), 0)::DECIMAL(28, 2) AS amount
FROM placed
GROUP BY week_id, record_type
