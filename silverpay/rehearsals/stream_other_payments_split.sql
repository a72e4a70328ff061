SELECT pay_bill_type, other_payment_id, row_version, e.timecard_id, amount, processed_at,
       e.is_deleted
FROM entries e JOIN payments ON other_payment_id = source_id
WHERE pay_bill_type > 0
