WITH versions AS (
    SELECT *, lag(row_version) OVER history AS previous_version,
           if(is_deleted IS TRUE, 0, coalesce(amount, 0)) AS counted,
           lag(if(is_deleted IS TRUE, 0, coalesce(amount, 0))) OVER history AS counted_before
    FROM (SELECT DISTINCT * FROM payroll_details)
    WINDOW history AS (PARTITION BY payroll_detail_id ORDER BY row_version)
),
cells AS (
    UNPIVOT (
        SELECT DISTINCT payroll_detail_id, row_version,
               [COLUMNS(* EXCLUDE (payroll_detail_id, row_version, changed_at, landed_at))::VARCHAR]
        FROM payroll_details
    ) ON COLUMNS(* EXCLUDE (payroll_detail_id, row_version))
),
compared AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (
               PARTITION BY payroll_detail_id, name ORDER BY row_version
           ) AS differs
    FROM cells
)
SELECT payroll_detail_id, row_version, previous_version, changed_at,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (differs), '') AS changed_columns,
       (counted - counted_before)::DECIMAL(20, 4) AS amount_change
FROM versions JOIN compared USING (payroll_detail_id, row_version)
WHERE previous_version IS NOT NULL
GROUP BY ALL
