SELECT week_id, from_date, to_date, to_date + 1 AS processing_date,
       if(landed_at < TIMESTAMP '2024-10-01', 1, 2) AS added_in_run
FROM weeks
