SELECT pay_bill_type, source_id,
       row_number() OVER (ORDER BY pay_bill_type, source_id) AS pay_bill_id,
       processed_at::DATE AS processed_date,
       (SELECT min(week_id) FROM weeks WHERE processed_at::DATE BETWEEN from_date AND to_date)
           AS pull_week_id
FROM entries
