WITH monthly AS (
    SELECT facility_id, if(pay_bill_type = 0, l.bill_category, p.bill_category) AS bill_category,
           date_trunc('month', processed_at)::DATE AS invoice_month,
           count(*) AS item_count, sum(amount)::DECIMAL(28, 2) AS amount
    FROM live_entries
    JOIN cards USING (timecard_id)
    LEFT JOIN line_item_types l ON line_item_type_id = type_id
    LEFT JOIN payment_types p ON payment_type_id = type_id
    WHERE side = 'bill' AND amount IS NOT NULL AND held_back IS NOT TRUE
      AND processed_at IS NOT NULL AND facility_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(amount) OVER (
           PARTITION BY facility_id, bill_category, year(invoice_month) ORDER BY invoice_month
       )::DECIMAL(28, 2) AS year_to_date
FROM monthly
