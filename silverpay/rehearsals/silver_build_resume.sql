SELECT table_name, rows_at_stop, if(rows_at_stop = 0, whole, rows_at_stop) AS rows_final,
       if(rows_at_stop = 0, 'seeded', 'kept') AS outcome
FROM (
    VALUES ('types', 3, 3), ('record_types', 6, 6), ('status_types', 5, 5)
    UNION ALL
    SELECT 'statuses', count(*) FILTER (landed_at < TIMESTAMP '2024-10-01'), count(*) FROM statuses
    UNION ALL
    SELECT 'work_weeks', count(*) FILTER (landed_at < TIMESTAMP '2024-10-01'), count(*) FROM weeks
    UNION ALL
    SELECT 'comments', 0, count(DISTINCT comments) FROM usable_comments
) sizes (table_name, rows_at_stop, whole)
