WITH texts AS (
    SELECT sha256(comments) AS comment_hash, comments,
           if(min(landed_at) < TIMESTAMP '2024-10-01', 1, 2) AS added_in_run
    FROM usable_comments GROUP BY comments
),
numbered AS (SELECT *, row_number() OVER (ORDER BY added_in_run, comment_hash) AS id FROM texts)
SELECT * EXCLUDE (id), if(added_in_run = 1, id, NULL) AS first_id, id AS comment_id FROM numbered
