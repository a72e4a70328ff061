WITH span AS (
    SELECT unnest(generate_series(min(from_date), max(to_date), INTERVAL 1 DAY))::DATE AS day
    FROM weeks WHERE from_date <= to_date
),
worked AS (SELECT shift_date AS day FROM lines UNION ALL SELECT shift_date FROM payments),
days AS (SELECT day FROM span UNION SELECT day FROM worked WHERE day IS NOT NULL)
SELECT d.day AS calendar_date,
       CASE WHEN count(week_id) > 1 THEN 'overlap'
            WHEN d.day IN (FROM span) THEN 'gap'
            ELSE 'outside' END AS fault,
       count(week_id) AS week_count, min(week_id) AS min_week_id, max(week_id) AS max_week_id,
       (SELECT count(*) FROM worked w WHERE w.day = d.day) AS records
FROM days d LEFT JOIN weeks ON d.day BETWEEN from_date AND to_date
GROUP BY d.day
HAVING count(week_id) <> 1
