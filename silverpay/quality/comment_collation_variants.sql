WITH spellings AS (
    SELECT comments, count(DISTINCT (source, source_id)) AS records
    FROM usable_comments GROUP BY comments
)
SELECT translate(rtrim(comments, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS folded,
       count(*) AS variants, sum(records)::BIGINT AS uses,
       first(comments ORDER BY records DESC, comments) AS usual_text
FROM spellings
GROUP BY folded
HAVING count(*) > 1
