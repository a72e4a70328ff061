SELECT changed_at::DATE AS change_date, count(*) AS delivered_rows,
       count(DISTINCT (payroll_detail_id, row_version)) AS versions,
       delivered_rows - versions AS replayed_rows,
       count(DISTINCT (payroll_detail_id, row_version))
           FILTER (landed_at > changed_at + INTERVAL 24 HOUR) AS late_versions,
       max(landed_at) AS last_landed_at
FROM payroll_details
GROUP BY change_date
