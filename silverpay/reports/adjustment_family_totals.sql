WITH RECURSIVE ties AS (
    SELECT DISTINCT unnest([timecard_id, adjusted_timecard_id]) AS a,
                    unnest([adjusted_timecard_id, timecard_id]) AS b
    FROM live_records WHERE timecard_id <> adjusted_timecard_id
),
relatives (timecard_id, relative) AS (
    SELECT DISTINCT a, a FROM ties
    UNION
    SELECT timecard_id, b FROM relatives JOIN ties ON a = relative
),
members AS (SELECT timecard_id, min(relative) AS family_id FROM relatives GROUP BY timecard_id)
SELECT family_id, count(DISTINCT timecard_id) AS timecard_count,
       coalesce(sum(pay), 0)::DECIMAL(28, 2) AS pay, coalesce(sum(bill), 0)::DECIMAL(28, 2) AS bill
FROM members LEFT JOIN live_records USING (timecard_id)
GROUP BY family_id
