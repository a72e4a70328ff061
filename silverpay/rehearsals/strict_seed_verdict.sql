SELECT *, if(offending_rows = 0, candidate_rows, 0) AS stored_rows
FROM (
    SELECT 'statuses', count(*), count(*) FILTER (length(status_name) > 50) FROM statuses
    UNION ALL
    SELECT 'work_weeks', count(*), count(*) - (SELECT count(*) FROM weeks) FROM work_week_dates
    UNION ALL
    SELECT 'comments', count(DISTINCT comments),
           count(DISTINCT comments) FILTER (length(comments) > 888)
    FROM written_comments
) verdicts (table_name, candidate_rows, offending_rows)
