WITH upserted AS (
    SELECT *, TIMESTAMP '2024-10-01' AS clock FROM early_cards
    UNION ALL
    SELECT *, TIMESTAMP '2025-02-01' FROM cards
),
states AS (
    SELECT * EXCLUDE (row_version, changed_at, landed_at, clock), min(clock) AS since
    FROM upserted GROUP BY ALL
)
SELECT timecard_id, brand_id, facility_id, clinician_id, contract_id, week_start, week_end, week_id,
       record_type, migration_flag, is_reportable, status_name,
       min(since) OVER (PARTITION BY timecard_id) AS etl_created, since AS etl_modified
FROM states LEFT JOIN active_statuses USING (status_id)
QUALIFY since = max(since) OVER (PARTITION BY timecard_id)
