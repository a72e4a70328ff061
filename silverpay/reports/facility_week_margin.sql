WITH placed AS (
    SELECT facility_id, pay, bill,
           (SELECT min(w.week_id) FROM weeks w WHERE shift_date BETWEEN from_date AND to_date)
               AS week_id
    FROM live_records LEFT JOIN cards USING (timecard_id)
),
totals AS (
    SELECT facility_id, week_id, coalesce(sum(pay), 0)::DECIMAL(28, 2) AS pay,
           coalesce(sum(bill), 0)::DECIMAL(28, 2) AS bill
    FROM placed GROUP BY facility_id, week_id
)
SELECT facility_id, week_id, facility_name, pay, bill,
       (bill - pay)::DOUBLE / nullif(bill, 0)::DOUBLE AS margin_share
FROM totals LEFT JOIN facilities USING (facility_id)
