WITH RECURSIVE parents AS (
    SELECT timecard_id, min(adjusted_timecard_id) AS parent_id
    FROM live_records WHERE timecard_id <> adjusted_timecard_id GROUP BY timecard_id
),
walks (timecard_id, reached, path) AS (
    SELECT timecard_id, parent_id, [timecard_id] FROM parents
    UNION ALL
    SELECT w.timecard_id, p.parent_id, list_append(path, reached)
    FROM walks w JOIN parents p ON p.timecard_id = reached
    WHERE NOT list_contains(path, reached)
),
roots AS (
    SELECT timecard_id, reached AS root_id, len(path)::INT AS depth
    FROM walks WHERE reached NOT IN (SELECT timecard_id FROM parents)
)
SELECT *, root_id IS NULL AS in_loop FROM parents LEFT JOIN roots USING (timecard_id)
