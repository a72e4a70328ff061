SELECT pay_bill_type, if(b.source_id IS NULL, s.created_at, b.created_at)::DATE AS created_date,
       count(*) FILTER (s.source_id IS NULL) AS missing,
       count(*) FILTER (b.source_id IS NULL) AS left_over,
       count(*) FILTER (s.source_id = b.source_id AND s.amount IS DISTINCT FROM b.amount)
           AS differing,
       count(*) FILTER (s.source_id = b.source_id AND s.amount IS NOT DISTINCT FROM b.amount)
           AS matching,
       coalesce(sum(s.amount), 0)::DECIMAL(28, 2) AS silver_amount,
       coalesce(sum(b.amount), 0)::DECIMAL(28, 2) AS source_amount
FROM early_entries s FULL JOIN entries b USING (pay_bill_type, source_id)
GROUP BY ALL
