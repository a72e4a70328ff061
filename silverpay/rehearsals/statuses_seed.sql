SELECT status_type, source_status_id, status_name,
       row_number() OVER (ORDER BY status_type, source_status_id) AS pay_bill_status_id
FROM statuses
