SELECT sha256(comments) AS comment_hash, comments, min(landed_at) AS first_landed_at,
       (SELECT count(*) FROM lines l WHERE l.comments = u.comments) AS payroll_records,
       (SELECT count(*) FROM payments p WHERE p.comments = u.comments) AS payment_records,
       NOT EXISTS (FROM lines l WHERE l.comments = u.comments)
           AND NOT EXISTS (FROM payments p WHERE p.comments = u.comments) AS is_unused
FROM usable_comments u
GROUP BY comments
