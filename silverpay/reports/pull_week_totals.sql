WITH placed AS (
    SELECT pay_bill_type, amount,
           (SELECT min(week_id) FROM weeks WHERE processed_at::DATE BETWEEN from_date AND to_date)
               AS pull_week_id,
           (SELECT min(week_id) FROM weeks WHERE shift_date BETWEEN from_date AND to_date)
               AS work_week_id
    FROM live_entries
)
SELECT pay_bill_type, pull_week_id, work_week_id, count(*) AS entries,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM placed
GROUP BY ALL
