WITH matched AS (
    SELECT payroll_detail_id, l.timecard_id, processed_at, t.row_version AS timecard_version,
           t.status_id
    FROM live_lines l
    LEFT JOIN timecards t ON t.timecard_id = l.timecard_id AND t.changed_at <= processed_at
    WHERE processed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payroll_detail_id ORDER BY t.row_version DESC) = 1
)
SELECT matched.*, status_name FROM matched LEFT JOIN active_statuses USING (status_id)
