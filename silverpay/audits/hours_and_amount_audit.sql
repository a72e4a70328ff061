WITH typed AS (
    SELECT payroll_detail_id,
           (((epoch_us(shift_end::TIME) + 500000) // 1000000
             - (epoch_us(shift_start::TIME) + 500000) // 1000000 + 86400) % 86400)::INT
               AS clock_seconds,
           round(quantity, 2)::DECIMAL(18, 2) AS quantity, round(rate, 2)::DECIMAL(18, 2) AS rate,
           round(amount, 2)::DECIMAL(18, 2) AS amount, coalesce(round(lunch, 2), 0) AS lunch
    FROM live_lines
)
SELECT * EXCLUDE (lunch),
       coalesce(abs(clock_seconds - (abs(quantity) + lunch) * 3600) > 60, false) AS hours_wrong,
       coalesce(100 * abs(amount - quantity::DECIMAL(30, 2) * rate)
                    > 1 + abs(quantity) + abs(rate), false) AS amount_wrong
FROM typed
WHERE hours_wrong OR amount_wrong
