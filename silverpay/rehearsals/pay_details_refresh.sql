WITH upserted AS (
    SELECT pay_bill_type, source_id, run,
           if(run = 1, TIMESTAMP '2024-10-01', TIMESTAMP '2025-02-01') AS clock,
           (SELECT min(week_id) FROM weeks
            WHERE processed_at::DATE BETWEEN from_date AND to_date
              AND (run = 2 OR landed_at < TIMESTAMP '2024-10-01')) AS week_id
    FROM entries_by_run
)
SELECT pay_bill_type, source_id, max(week_id) FILTER (run = 1) AS first_week_id,
       last(week_id ORDER BY run) AS pull_week_id, min(clock) AS etl_created,
       if(first_week_id IS DISTINCT FROM pull_week_id, max(clock), min(clock)) AS etl_modified
FROM upserted
GROUP BY pay_bill_type, source_id
