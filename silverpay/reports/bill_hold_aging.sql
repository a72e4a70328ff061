WITH held AS (
    SELECT facility_id, round(bill_amount, 2) AS amount, DATE '2025-02-01' - created_at::DATE AS age
    FROM live_payments LEFT JOIN cards USING (timecard_id)
    WHERE bill_hold AND bill_amount IS NOT NULL
)
SELECT facility_id, count(*) AS item_count,
       sum(if(age <= 30, amount, 0))::DECIMAL(28, 2) AS up_to_30,
       sum(if(age > 30 AND age <= 60, amount, 0))::DECIMAL(28, 2) AS days_31_to_60,
       sum(if(age > 60 AND age <= 90, amount, 0))::DECIMAL(28, 2) AS days_61_to_90,
       sum(if(age > 90, amount, 0))::DECIMAL(28, 2) AS over_90,
       sum(if(age IS NULL, amount, 0))::DECIMAL(28, 2) AS undated,
       max(age)::INT AS oldest_days
FROM held
GROUP BY facility_id
