SELECT timecard_id, facility_id, clinician_id,
       count(*) FILTER (is_line) AS line_count, count(*) FILTER (NOT is_line) AS payment_count,
       coalesce(sum(paid_hours), 0)::DECIMAL(28, 2) AS paid_hours,
       coalesce(sum(pay), 0)::DECIMAL(28, 2) AS pay,
       coalesce(sum(bill), 0)::DECIMAL(28, 2) AS bill,
       (coalesce(sum(bill), 0) - coalesce(sum(pay), 0))::DECIMAL(28, 2) AS margin
FROM cards LEFT JOIN live_records USING (timecard_id)
GROUP BY timecard_id, facility_id, clinician_id
