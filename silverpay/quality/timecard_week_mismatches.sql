SELECT timecard_id,
       CASE WHEN week_start IS NULL OR week_end IS NULL THEN 'missing_dates'
            WHEN w.week_id IS NULL THEN 'unknown_week'
            WHEN week_start < w.from_date OR week_start > w.to_date THEN 'wrong_week'
            WHEN (week_start, week_end) <> (w.from_date, w.to_date) THEN 'shifted_dates'
       END AS fault,
       c.week_id, week_start,
       (SELECT min(s.week_id) FROM weeks s WHERE week_start BETWEEN s.from_date AND s.to_date)
           AS suggested_week_id
FROM cards c LEFT JOIN weeks w ON w.week_id = c.week_id
WHERE fault IS NOT NULL
