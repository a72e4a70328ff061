WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY timecard_id ORDER BY row_version)
              - row_number() OVER (PARTITION BY timecard_id, status_id ORDER BY row_version)
              AS island
    FROM (SELECT DISTINCT * FROM timecards)
),
periods AS (
    SELECT timecard_id, status_id, min(row_version) AS first_version,
           arg_min(changed_at, row_version) AS valid_from, count(*) AS version_count
    FROM islands GROUP BY timecard_id, status_id, island
)
SELECT timecard_id, (row_number() OVER history)::INT AS period_number, status_id, status_name,
       valid_from, lead(valid_from) OVER history AS valid_to, version_count,
       lead(first_version) OVER history IS NULL AS is_current
FROM periods LEFT JOIN active_statuses USING (status_id)
WINDOW history AS (PARTITION BY timecard_id ORDER BY first_version)
