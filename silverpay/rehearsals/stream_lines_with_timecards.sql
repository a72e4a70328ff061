SELECT payroll_detail_id, timecard_id, round(amount, 2)::DECIMAL(18, 2) AS amount,
       c.row_version AS timecard_version, facility_id, clinician_id
FROM lines LEFT JOIN cards c USING (timecard_id)
