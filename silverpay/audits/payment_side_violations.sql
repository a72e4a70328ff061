SELECT source_id AS other_payment_id, side, payment_type_id, timecard_id, description, amount
FROM live_entries JOIN payment_types ON payment_type_id = type_id
WHERE pay_bill_type = 1 AND NOT is_payable OR pay_bill_type = 2 AND NOT is_billable
