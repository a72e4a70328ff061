WITH swept AS (
    SELECT payroll_detail_id, clinician_id, shift_start, shift_end,
           max(shift_end) OVER (
               PARTITION BY clinician_id ORDER BY shift_start, payroll_detail_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS busy_until
    FROM live_lines l JOIN cards USING (timecard_id)
    WHERE l.record_type IN (1, 2) AND quantity > 0 AND shift_end > shift_start
      AND clinician_id IS NOT NULL
)
SELECT *, (epoch_us(least(shift_end, busy_until)) - epoch_us(shift_start)) // 1000000
              AS overlap_seconds
FROM swept
WHERE shift_start < busy_until
