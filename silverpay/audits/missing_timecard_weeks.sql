WITH covered AS (
    SELECT DISTINCT contract_id, week_start - dayofweek(week_start)::INT AS sunday FROM cards
)
SELECT a.contract_id, a.sunday + 7 AS first_missing, min(b.sunday) - 7 AS last_missing,
       ((min(b.sunday) - a.sunday) // 7 - 1)::INT AS missing_weeks
FROM covered a JOIN covered b ON b.contract_id = a.contract_id AND b.sunday > a.sunday
GROUP BY a.contract_id, a.sunday
HAVING missing_weeks > 0
