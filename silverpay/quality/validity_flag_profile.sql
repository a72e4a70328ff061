SELECT pay_bill_type, is_deleted, is_reportable, test_flag, held_back, count(*) AS entries,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM entries
GROUP BY ALL
