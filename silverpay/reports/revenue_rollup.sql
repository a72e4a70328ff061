SELECT (3 - grouping(brand_id) - grouping(region_code) - grouping(c.facility_id))::INT AS depth,
       brand_id, region_code, c.facility_id, count(*) AS item_count,
       sum(if(is_contra_revenue, 0, amount))::DECIMAL(28, 2) AS gross,
       sum(if(is_contra_revenue, amount, 0))::DECIMAL(28, 2) AS contra,
       sum(amount)::DECIMAL(28, 2) AS net
FROM live_entries
LEFT JOIN cards c USING (timecard_id)
LEFT JOIN facilities f ON f.facility_id = c.facility_id
WHERE side = 'bill' AND amount IS NOT NULL
GROUP BY ROLLUP (brand_id, region_code, c.facility_id)
HAVING count(*) > 0
