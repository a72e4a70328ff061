WITH counted AS (
    SELECT timecard_id, record_type, count(*) AS line_count,
           count(*) - count(processed_at) AS open_lines,
           min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
    FROM live_lines WHERE timecard_id IS NOT NULL AND record_type IS NOT NULL
    GROUP BY ALL
),
last_lines AS (
    SELECT timecard_id, record_type, payroll_detail_id AS last_line_id,
           processed_by AS last_processed_by
    FROM live_lines WHERE processed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY timecard_id, record_type ORDER BY processed_at DESC, payroll_detail_id DESC
    ) = 1
)
SELECT * FROM counted LEFT JOIN last_lines USING (timecard_id, record_type)
