SELECT sha256(comments) AS comment_hash, comments,
       row_number() OVER (ORDER BY sha256(comments)) AS comment_id
FROM usable_comments
GROUP BY comments
