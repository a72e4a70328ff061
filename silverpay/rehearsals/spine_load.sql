SELECT pay_bill_type, source_id,
       row_number() OVER (ORDER BY pay_bill_type, source_id) AS pay_bill_id
FROM entries
